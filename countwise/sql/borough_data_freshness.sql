-- Each district's latest month with rows and its lag behind the latest month overall.
WITH l AS (
  SELECT borough, MAX(year * 12 + month) AS idx
  FROM incident_counts WHERE month BETWEEN 1 AND 12
  GROUP BY borough
)
SELECT borough, CAST((idx - 1) // 12 AS INTEGER) AS last_year, CAST((idx - 1) % 12 + 1 AS INTEGER) AS last_month,
       CAST(MAX(idx) OVER () - idx AS INTEGER) AS months_behind
FROM l
