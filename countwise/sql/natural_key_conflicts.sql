-- Natural keys whose rows disagree on the value (null counts as a value).
SELECT lsoa_code, major_category, minor_category, year, month,
       COUNT(*) AS rows,
       COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS "values",
       MIN(value) AS min_value, MAX(value) AS max_value
FROM incident_counts
GROUP BY lsoa_code, major_category, minor_category, year, month
HAVING COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
