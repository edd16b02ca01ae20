-- Each category's share of its year's total, every year.
SELECT year, major_category,
       CAST(SUM(value) * 100 AS DOUBLE) / CAST(NULLIF(SUM(SUM(value)) OVER (PARTITION BY year), 0) AS DOUBLE) AS percentage
FROM incident_counts
GROUP BY year, major_category
