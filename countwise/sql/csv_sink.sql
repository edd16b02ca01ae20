-- The district-area report, as read back from its CSV files.
SELECT year, borough, lsoa_code, CAST(SUM(value) AS BIGINT) AS total FROM incident_counts GROUP BY year, borough, lsoa_code
