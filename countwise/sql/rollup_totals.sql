-- Totals rolled up from (year, district, category) to a grand total.
SELECT CASE GROUPING_ID(year, borough, major_category)
         WHEN 0 THEN 'year_borough_major' WHEN 1 THEN 'year_borough'
         WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, borough, major_category, CAST(SUM(value) AS BIGINT) AS total
FROM incident_counts
GROUP BY ROLLUP (year, borough, major_category)
