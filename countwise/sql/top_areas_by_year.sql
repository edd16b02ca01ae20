-- The ten areas with the largest totals in each year, ties at the cut kept.
WITH t AS (
  SELECT year, lsoa_code, CAST(SUM(value) AS BIGINT) AS total
  FROM incident_counts GROUP BY year, lsoa_code HAVING SUM(value) IS NOT NULL
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank FROM t
)
SELECT year, lsoa_code, total, rank FROM r WHERE rank <= 10
