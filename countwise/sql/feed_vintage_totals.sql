-- Each data month's total as known at the end of every later calendar month.
WITH m AS (
  SELECT year, month, MIN(date_trunc('month', received_at)) AS first,
         (SELECT MAX(date_trunc('month', received_at)) FROM incident_feed) AS last
  FROM incident_feed GROUP BY year, month
), g AS (SELECT year, month, UNNEST(generate_series(first, last, INTERVAL 1 MONTH)) AS vintage FROM m),
k AS (
  SELECT g.year, g.month, vintage, lsoa_code, major_category, minor_category,
         ARG_MAX({'v': value}, (received_at, submission_id)) AS now
  FROM g JOIN incident_feed f ON f.year = g.year AND f.month = g.month AND received_at < vintage + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT year, month, CAST(vintage AS DATE) AS vintage, COUNT(*) AS keys, CAST(SUM(now.v) AS BIGINT) AS total
FROM k GROUP BY year, month, vintage
