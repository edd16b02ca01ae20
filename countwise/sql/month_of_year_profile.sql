-- Totals per month number across all years, with each month's share of the grand total.
SELECT month, CAST(SUM(value) AS BIGINT) AS total,
       CAST(SUM(value) * 100 AS DOUBLE) / CAST(NULLIF(SUM(SUM(value)) OVER (), 0) AS DOUBLE) AS percentage
FROM incident_counts
GROUP BY month
