-- District-by-year and category-by-year totals, stacked.
SELECT 'total_by_borough_year' AS report, borough AS label, year, CAST(SUM(value) AS BIGINT) AS total
FROM incident_counts GROUP BY borough, year
UNION ALL
SELECT 'total_by_major_year' AS report, major_category AS label, year, CAST(SUM(value) AS BIGINT) AS total
FROM incident_counts GROUP BY major_category, year
