-- Rows with a month outside 1-12 or a negative value.
SELECT lsoa_code, borough, major_category, minor_category, value, year, month,
       CASE WHEN (month NOT BETWEEN 1 AND 12) AND value < 0 THEN 'month_and_value'
            WHEN month NOT BETWEEN 1 AND 12 THEN 'month'
            ELSE 'value' END AS problem
FROM incident_counts
WHERE month NOT BETWEEN 1 AND 12 OR value < 0
