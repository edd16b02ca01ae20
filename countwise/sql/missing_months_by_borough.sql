-- Calendar months with no rows between each district's first and last month with rows.
WITH p AS (
  SELECT DISTINCT borough, CAST(year * 12 + month AS BIGINT) AS idx
  FROM incident_counts WHERE month BETWEEN 1 AND 12
), s AS (
  SELECT borough, MIN(idx) AS lo, MAX(idx) AS hi FROM p GROUP BY borough
), e AS (
  SELECT borough, unnest(range(lo, hi + 1)) AS idx FROM s
)
SELECT e.borough, CAST((e.idx - 1) // 12 AS INTEGER) AS year, CAST((e.idx - 1) % 12 + 1 AS INTEGER) AS month
FROM e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.borough IS NOT DISTINCT FROM e.borough AND p.idx = e.idx)
