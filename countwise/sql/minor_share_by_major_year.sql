-- Each sub-category's share of its top-level category in the same year.
SELECT year, major_category, minor_category, CAST(SUM(value) AS BIGINT) AS total,
       CAST(SUM(value) * 100 AS DOUBLE)
         / CAST(NULLIF(SUM(SUM(value)) OVER (PARTITION BY year, major_category), 0) AS DOUBLE) AS percentage
FROM incident_counts
GROUP BY year, major_category, minor_category
