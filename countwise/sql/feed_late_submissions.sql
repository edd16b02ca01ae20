-- Submissions received more than 60 whole days after their data month ended.
WITH u AS (SELECT * FROM incident_feed QUALIFY ROW_NUMBER() OVER (PARTITION BY submission_id ORDER BY received_at) = 1), d AS (
  SELECT submission_id, lsoa_code, major_category, minor_category, year, month, received_at,
         CAST(floor((epoch_us(received_at)
                     - CAST(date_diff('day', DATE '1970-01-01', make_date(year, month, 1) + INTERVAL 1 MONTH) AS BIGINT) * 86400000000)
                    / 86400000000.0) AS INTEGER) AS days_late
  FROM u
)
SELECT * FROM d WHERE days_late > 60
