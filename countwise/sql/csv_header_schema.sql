-- Each landed file's header names by position, with the type bound to the position.
WITH h AS (
  SELECT file_name,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM incident_lines WHERE line_no = 1
)
SELECT file_name, CAST(p AS INTEGER) AS position, f[p] AS column_name,
       CASE WHEN p <= 4 THEN 'string' ELSE 'int' END AS column_type
FROM h, range(1, 8) AS r(p)
