-- Per district and year, a map from top-level category to total.
WITH c AS (
  SELECT borough, year, major_category, CAST(SUM(value) AS BIGINT) AS total
  FROM incident_counts GROUP BY borough, year, major_category
)
SELECT borough, year, map_from_entries(list({'k': major_category, 'v': total} ORDER BY major_category)) AS totals
FROM c GROUP BY borough, year
