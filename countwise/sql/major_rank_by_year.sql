-- Dense rank of the top-level categories by total within each year.
WITH t AS (
  SELECT year, major_category, CAST(SUM(value) AS BIGINT) AS total
  FROM incident_counts GROUP BY year, major_category
)
SELECT year, major_category, total,
       CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank
FROM t
