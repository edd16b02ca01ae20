-- Half the L1 distance between each district's category mix and the previous
-- year's: sum |a*B - b*A| / (2*A*B) from category totals a, b and year totals A, B.
WITH c AS (
  SELECT borough, year, major_category, CAST(COALESCE(SUM(value), 0) AS HUGEINT) AS total,
         SUM(SUM(value)) OVER (PARTITION BY borough, year) AS year_total
  FROM incident_counts GROUP BY borough, year, major_category
), t AS (
  SELECT * FROM c WHERE year_total > 0
), p AS (
  SELECT borough, year, major_category, total AS a, 0::HUGEINT AS b, year_total::HUGEINT AS a_total, 0::HUGEINT AS b_total FROM t
  UNION ALL
  SELECT borough, year + 1, major_category, 0::HUGEINT, total, 0::HUGEINT, year_total::HUGEINT FROM t
), g AS (
  SELECT borough, year, major_category, SUM(a) AS a, SUM(b) AS b, MAX(a_total) AS a_total, MAX(b_total) AS b_total
  FROM p GROUP BY borough, year, major_category
), w AS (
  SELECT *, MAX(a_total) OVER (PARTITION BY borough, year) AS big_a, MAX(b_total) OVER (PARTITION BY borough, year) AS big_b
  FROM g
)
SELECT borough, year,
       CAST(SUM(abs(a * big_b - b * big_a)) AS DOUBLE) / CAST(2 * MAX(big_a) * MAX(big_b) AS DOUBLE) AS drift,
       CAST(COUNT(*) AS INTEGER) AS categories
FROM w GROUP BY borough, year
HAVING MAX(big_a) > 0 AND MAX(big_b) > 0
