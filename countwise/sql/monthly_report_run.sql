-- Facts with the rows of every key in the feed replaced by its current version.
WITH c AS (
  SELECT lsoa_code, major_category, minor_category, year, month,
         ARG_MAX({'b': borough, 'v': value}, (received_at, submission_id)) AS now
  FROM incident_feed GROUP BY ALL
), k AS (SELECT DISTINCT lsoa_code, major_category, minor_category, year, month, TRUE AS known FROM incident_counts)
SELECT lsoa_code, borough, major_category, minor_category, value, year, month, 'kept' AS origin
FROM incident_counts ANTI JOIN c USING (lsoa_code, major_category, minor_category, year, month)
UNION ALL
SELECT lsoa_code, now.b, major_category, minor_category, now.v, year, month,
       CASE WHEN known THEN 'replaced' ELSE 'added' END
FROM c LEFT JOIN k USING (lsoa_code, major_category, minor_category, year, month)
