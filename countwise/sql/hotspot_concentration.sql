-- The fewest areas that hold half of each category's incidents in a year.
WITH t AS (
  SELECT year, major_category, lsoa_code, GREATEST(COALESCE(SUM(value), 0), 0) AS v
  FROM incident_counts GROUP BY year, major_category, lsoa_code
), r AS (
  SELECT *, SUM(v) OVER (PARTITION BY year, major_category) AS total,
         SUM(v) OVER (PARTITION BY year, major_category ORDER BY v DESC, lsoa_code ROWS UNBOUNDED PRECEDING) - v AS before
  FROM t
), a AS (SELECT year, COUNT(DISTINCT lsoa_code) AS areas FROM incident_counts GROUP BY year)
SELECT r.year, major_category, CAST(MAX(total) AS BIGINT) AS total,
       COUNT(*) FILTER (WHERE v > 0 AND 2 * before < total) AS areas_for_half, MAX(areas) AS areas,
       100.0 * COUNT(*) FILTER (WHERE v > 0 AND 2 * before < total) / MAX(areas) AS pct_of_areas
FROM r JOIN a ON a.year IS NOT DISTINCT FROM r.year
GROUP BY r.year, major_category
