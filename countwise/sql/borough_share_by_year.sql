-- Each district's total and share of its year's total.
SELECT year, borough, CAST(SUM(value) AS BIGINT) AS total,
       CAST(SUM(value) * 100 AS DOUBLE) / CAST(NULLIF(SUM(SUM(value)) OVER (PARTITION BY year), 0) AS DOUBLE) AS percentage
FROM incident_counts
GROUP BY year, borough
