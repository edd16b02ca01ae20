-- Areas filed under more than one district.
SELECT lsoa_code, CAST(COUNT(DISTINCT borough) AS INTEGER) AS n_boroughs,
       list_sort(list(DISTINCT borough)) AS boroughs, COUNT(*) AS rows
FROM incident_counts
WHERE borough IS NOT NULL
GROUP BY lsoa_code
HAVING COUNT(DISTINCT borough) > 1
