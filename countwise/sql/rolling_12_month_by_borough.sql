-- Each district's monthly total and its trailing twelve-month total.
WITH m AS (
  SELECT borough, year, month, CAST(SUM(value) AS BIGINT) AS month_total
  FROM incident_counts WHERE month BETWEEN 1 AND 12
  GROUP BY borough, year, month
)
SELECT borough, year, month, month_total,
       CAST(SUM(month_total) OVER w AS BIGINT) AS rolling_total,
       CAST(COUNT(*) OVER w AS INTEGER) AS months_present
FROM m
WINDOW w AS (PARTITION BY borough ORDER BY year * 12 + month RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
