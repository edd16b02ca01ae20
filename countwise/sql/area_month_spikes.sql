-- Area-months more than three sample standard deviations above the area's mean, from exact sums.
WITH t AS (
  SELECT lsoa_code, year, month, CAST(SUM(value) AS BIGINT) AS total
  FROM incident_counts WHERE month BETWEEN 1 AND 12
  GROUP BY lsoa_code, year, month HAVING SUM(value) IS NOT NULL
), m AS (
  SELECT *, COUNT(*) OVER w AS n,
         SUM(CAST(total AS HUGEINT)) OVER w AS s1,
         SUM(CAST(total AS HUGEINT) * CAST(total AS HUGEINT)) OVER w AS s2
  FROM t WINDOW w AS (PARTITION BY lsoa_code)
), s AS (
  SELECT lsoa_code, year, month, total, n,
         CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS mean,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) AS sd
  FROM m
)
SELECT lsoa_code, year, month, total, mean, sd, (total - mean) / sd AS z
FROM s WHERE n >= 12 AND sd > 0 AND (total - mean) / sd > 3
