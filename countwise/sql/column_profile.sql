-- Rows, nulls, distinct values and extremes of each fact column.
SELECT 'lsoa_code' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(lsoa_code) AS nulls, COUNT(DISTINCT lsoa_code) AS distinct_values, CAST(MIN(lsoa_code) AS VARCHAR) AS min_value, CAST(MAX(lsoa_code) AS VARCHAR) AS max_value FROM incident_counts
UNION ALL
SELECT 'borough' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(borough) AS nulls, COUNT(DISTINCT borough) AS distinct_values, CAST(MIN(borough) AS VARCHAR) AS min_value, CAST(MAX(borough) AS VARCHAR) AS max_value FROM incident_counts
UNION ALL
SELECT 'major_category' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(major_category) AS nulls, COUNT(DISTINCT major_category) AS distinct_values, CAST(MIN(major_category) AS VARCHAR) AS min_value, CAST(MAX(major_category) AS VARCHAR) AS max_value FROM incident_counts
UNION ALL
SELECT 'minor_category' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(minor_category) AS nulls, COUNT(DISTINCT minor_category) AS distinct_values, CAST(MIN(minor_category) AS VARCHAR) AS min_value, CAST(MAX(minor_category) AS VARCHAR) AS max_value FROM incident_counts
UNION ALL
SELECT 'value' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(value) AS nulls, COUNT(DISTINCT value) AS distinct_values, CAST(MIN(value) AS VARCHAR) AS min_value, CAST(MAX(value) AS VARCHAR) AS max_value FROM incident_counts
UNION ALL
SELECT 'year' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(year) AS nulls, COUNT(DISTINCT year) AS distinct_values, CAST(MIN(year) AS VARCHAR) AS min_value, CAST(MAX(year) AS VARCHAR) AS max_value FROM incident_counts
UNION ALL
SELECT 'month' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(month) AS nulls, COUNT(DISTINCT month) AS distinct_values, CAST(MIN(month) AS VARCHAR) AS min_value, CAST(MAX(month) AS VARCHAR) AS max_value FROM incident_counts
