-- The three largest category pairs in each district, ties at the cut kept.
WITH t AS (
  SELECT borough, major_category, minor_category, CAST(SUM(value) AS BIGINT) AS total
  FROM incident_counts GROUP BY borough, major_category, minor_category HAVING SUM(value) IS NOT NULL
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY borough ORDER BY total DESC) AS INTEGER) AS rank FROM t
)
SELECT borough, major_category, minor_category, total, rank FROM r WHERE rank <= 3
