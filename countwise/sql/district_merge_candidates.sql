-- Pairs of districts that share more than half of the area-years of the one with fewer.
WITH d AS (SELECT DISTINCT borough, lsoa_code, year FROM incident_counts WHERE borough IS NOT NULL),
n AS (SELECT borough, COUNT(*) AS n FROM d GROUP BY borough),
p AS (
  SELECT a.borough AS borough_a, b.borough AS borough_b, COUNT(*) AS shared_area_years
  FROM d a JOIN d b ON a.lsoa_code = b.lsoa_code AND a.year = b.year AND a.borough < b.borough
  GROUP BY a.borough, b.borough
)
SELECT borough_a, borough_b, x.n AS area_years_a, y.n AS area_years_b, shared_area_years,
       CAST(shared_area_years AS DOUBLE) / LEAST(x.n, y.n) AS overlap
FROM p JOIN n x ON x.borough = borough_a JOIN n y ON y.borough = borough_b
WHERE 2 * shared_area_years > LEAST(x.n, y.n)
