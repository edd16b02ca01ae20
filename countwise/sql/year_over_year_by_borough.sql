-- Each district's yearly total against the year before.
WITH t AS (
  SELECT borough, year, CAST(SUM(value) AS BIGINT) AS total FROM incident_counts GROUP BY borough, year
)
SELECT cur.borough, cur.year, cur.total, prev.total AS previous_total,
       cur.total - prev.total AS change,
       CAST((cur.total - prev.total) * 100 AS DOUBLE) / CAST(NULLIF(prev.total, 0) AS DOUBLE) AS change_pct
FROM t AS cur
LEFT JOIN t AS prev ON prev.borough IS NOT DISTINCT FROM cur.borough AND prev.year = cur.year - 1
