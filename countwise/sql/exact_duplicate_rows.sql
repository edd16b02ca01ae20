-- Full rows that occur more than once.
SELECT lsoa_code, borough, major_category, minor_category, value, year, month, COUNT(*) AS copies
FROM incident_counts
GROUP BY lsoa_code, borough, major_category, minor_category, value, year, month
HAVING COUNT(*) > 1
