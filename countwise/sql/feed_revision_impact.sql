-- Per data month: keys, revised keys, total as first submitted and current total.
WITH u AS (SELECT * FROM incident_feed QUALIFY ROW_NUMBER() OVER (PARTITION BY submission_id ORDER BY received_at) = 1),
v AS (
  SELECT *, COUNT(*) OVER (PARTITION BY lsoa_code, major_category, minor_category, year, month) AS versions,
         ROW_NUMBER() OVER (PARTITION BY lsoa_code, major_category, minor_category, year, month ORDER BY received_at, submission_id) AS first_rank,
         ROW_NUMBER() OVER (PARTITION BY lsoa_code, major_category, minor_category, year, month ORDER BY received_at DESC, submission_id DESC) AS last_rank
  FROM u
), k AS (
  SELECT year, month, MAX(versions) AS versions,
         MAX(CASE WHEN first_rank = 1 THEN value END) AS first_value,
         MAX(CASE WHEN last_rank = 1 THEN value END) AS current_value
  FROM v GROUP BY lsoa_code, major_category, minor_category, year, month
)
SELECT year, month, COUNT(*) AS keys, COUNT(*) FILTER (WHERE versions > 1) AS revised_keys,
       CAST(SUM(first_value) AS BIGINT) AS first_total, CAST(SUM(current_value) AS BIGINT) AS current_total,
       CAST(SUM(current_value) AS BIGINT) - CAST(SUM(first_value) AS BIGINT) AS change
FROM k GROUP BY year, month
