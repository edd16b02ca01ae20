-- Change in each category's yearly share against the year before, in points.
WITH s AS (
  SELECT year, major_category,
         CAST(SUM(value) * 100 AS DOUBLE) / CAST(NULLIF(SUM(SUM(value)) OVER (PARTITION BY year), 0) AS DOUBLE) AS percentage
  FROM incident_counts GROUP BY year, major_category
)
SELECT cur.year, cur.major_category, cur.percentage, prev.percentage AS previous_percentage,
       cur.percentage - prev.percentage AS change_points
FROM s AS cur
LEFT JOIN s AS prev ON prev.major_category = cur.major_category AND prev.year = cur.year - 1
