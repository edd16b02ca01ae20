-- Landed data lines rejected by the line rules, with the reason.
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
)
SELECT line_id, file_name, line_no,
       CASE WHEN n_fields < 7 THEN 'too_few_fields' ELSE 'bad_integer' END AS reason
FROM p
WHERE NOT (n_fields >= 7 AND value IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL)
