-- Per landed file: header check and counts of accepted, rejected and blank data lines.
WITH l AS (
  SELECT line_id, file_name, line_no,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM incident_lines
  WHERE line_no > 1
), p AS (
  SELECT line_id, file_name, line_no, f, len(f) AS n_fields,
         CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END AS value,
         CASE WHEN regexp_matches(f[6], '^[+-]?[0-9]+$') THEN TRY_CAST(f[6] AS INTEGER) END AS year,
         CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS INTEGER) END AS month
  FROM l
), c AS (
  SELECT file_name, COUNT(*) FILTER (WHERE n_fields >= 7 AND value IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL) AS accepted,
         COUNT(*) FILTER (WHERE NOT (n_fields >= 7 AND value IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL)) AS rejected,
         COUNT(*) FILTER (WHERE n_fields = 1 AND f[1] = '') AS blank
  FROM p GROUP BY file_name
), h AS (
  SELECT file_name, COUNT(*) AS lines,
         MAX(CASE WHEN line_no = 1 THEN line END) AS header,
         COALESCE(bool_or(CASE WHEN line_no = 1 THEN
             (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END)
             = 'lsoa_code,borough,major_category,minor_category,value,year,month' END), false) AS header_ok
  FROM incident_lines GROUP BY file_name
)
SELECT h.file_name, h.lines, h.header, h.header_ok,
       COALESCE(c.accepted, 0) AS accepted, COALESCE(c.rejected, 0) AS rejected, COALESCE(c.blank, 0) AS blank
FROM h LEFT JOIN c USING (file_name)
