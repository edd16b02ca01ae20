-- District spellings that share a canonical form (NFC, trimmed, lower-cased).
WITH s AS (
  SELECT lower(trim(nfc_normalize(borough))) AS canonical, borough, COUNT(*) AS rows
  FROM incident_counts WHERE borough IS NOT NULL GROUP BY borough
)
SELECT canonical, borough, rows FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING COUNT(*) > 1)
