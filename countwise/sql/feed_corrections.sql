-- Keys with more than one submission: versions, first and current values.
WITH u AS (SELECT * FROM incident_feed QUALIFY ROW_NUMBER() OVER (PARTITION BY submission_id ORDER BY received_at) = 1), v AS (
  SELECT *, COUNT(*) OVER k AS versions,
         ROW_NUMBER() OVER (PARTITION BY lsoa_code, major_category, minor_category, year, month ORDER BY received_at, submission_id) AS first_rank,
         ROW_NUMBER() OVER (PARTITION BY lsoa_code, major_category, minor_category, year, month ORDER BY received_at DESC, submission_id DESC) AS last_rank
  FROM u WINDOW k AS (PARTITION BY lsoa_code, major_category, minor_category, year, month)
)
SELECT f.lsoa_code, f.major_category, f.minor_category, f.year, f.month, f.versions,
       f.value AS first_value, f.received_at AS first_received_at,
       l.value AS last_value, l.received_at AS last_received_at
FROM v AS f JOIN v AS l USING (lsoa_code, major_category, minor_category, year, month)
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.versions > 1
