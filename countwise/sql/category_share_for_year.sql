-- Category shares of the default year (2016): 100 x category sum / year sum.
SELECT major_category,
       CAST(SUM(value) * 100 AS DOUBLE) / CAST(NULLIF(SUM(SUM(value)) OVER (), 0) AS DOUBLE) AS percentage
FROM incident_counts
WHERE year = 2016
GROUP BY major_category
