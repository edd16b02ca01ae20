WITH dated AS (
    SELECT major_category, year * 12 + month - 1 AS month_at, value FROM incident_counts WHERE month BETWEEN 1 AND 12
), months AS (
    SELECT category.major_category, span.month_at
    FROM (SELECT DISTINCT major_category FROM dated) category,
         (SELECT unnest(range(min(month_at), max(month_at) + 1)) AS month_at FROM dated) span
), totals AS (
    SELECT m.major_category, m.month_at, CAST(coalesce(sum(d.value), 0) AS BIGINT) AS total
    FROM months m LEFT JOIN dated d ON m.month_at = d.month_at AND m.major_category IS NOT DISTINCT FROM d.major_category
    GROUP BY ALL
), trends AS (
    SELECT *,
        (2 * sum(total) OVER (PARTITION BY major_category ORDER BY month_at ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + lag(total, 6) OVER (PARTITION BY major_category ORDER BY month_at)
            + lead(total, 6) OVER (PARTITION BY major_category ORDER BY month_at)) / 24 AS trend
    FROM totals
), means AS (
    SELECT major_category, month_at % 12 AS month_no, avg(total - trend) AS mean FROM trends GROUP BY ALL
), seasons AS (
    SELECT *, mean - avg(mean) OVER (PARTITION BY major_category) AS season FROM means
)
SELECT t.major_category, CAST(t.month_at // 12 AS INTEGER) AS year, CAST(t.month_at % 12 + 1 AS INTEGER) AS month, t.total, t.trend,
    CASE WHEN (SELECT max(month_at) - min(month_at) FROM dated) >= 23 THEN t.total - s.season END AS adjusted
FROM trends t JOIN seasons s ON t.major_category IS NOT DISTINCT FROM s.major_category AND t.month_at % 12 = s.month_no
ORDER BY 1, 2, 3
