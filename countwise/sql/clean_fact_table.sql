-- One row per natural key without contradictions, with one spelling per district.
WITH s AS (
  SELECT borough, COUNT(*) AS n, lower(trim(nfc_normalize(borough), ' ' || chr(9) || chr(10) || chr(13))) AS canonical
  FROM incident_counts WHERE borough IS NOT NULL GROUP BY borough
), c AS (
  SELECT borough AS stored, FIRST_VALUE(borough) OVER (PARTITION BY canonical ORDER BY n DESC, borough) AS chosen FROM s
), f AS (SELECT i.* REPLACE (chosen AS borough) FROM incident_counts i LEFT JOIN c ON stored = borough WHERE month BETWEEN 1 AND 12)
SELECT lsoa_code, MAX(borough) AS borough, major_category, minor_category, MAX(value) AS value, year, month
FROM f GROUP BY lsoa_code, major_category, minor_category, year, month
HAVING COUNT(DISTINCT value) <= 1 AND COUNT(DISTINCT borough) <= 1
