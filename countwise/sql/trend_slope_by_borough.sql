-- Least-squares slope of each district's yearly totals against year, from exact sums.
WITH t AS (
  SELECT borough, CAST(year AS HUGEINT) AS x, CAST(SUM(value) AS HUGEINT) AS y
  FROM incident_counts GROUP BY borough, year HAVING SUM(value) IS NOT NULL
)
SELECT borough, CAST(COUNT(*) AS INTEGER) AS years,
       CAST(SUM(y) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean_total,
       CAST(COUNT(*) * SUM(x * y) - SUM(x) * SUM(y) AS DOUBLE)
         / CAST(COUNT(*) * SUM(x * x) - SUM(x) * SUM(x) AS DOUBLE) AS slope
FROM t GROUP BY borough HAVING COUNT(*) >= 2
