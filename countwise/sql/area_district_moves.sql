-- Years in which an area's set of districts differs from the previous year's.
WITH s AS (
  SELECT lsoa_code, year, list_sort(list(DISTINCT borough)) AS boroughs
  FROM incident_counts WHERE borough IS NOT NULL
  GROUP BY lsoa_code, year
), p AS (
  SELECT cur.lsoa_code, cur.year, prev.boroughs AS previous_boroughs, cur.boroughs
  FROM s AS cur JOIN s AS prev ON prev.lsoa_code = cur.lsoa_code AND prev.year = cur.year - 1
)
SELECT * FROM p WHERE previous_boroughs <> boroughs
