-- Submissions delivered in more than one row.
SELECT submission_id, COUNT(*) AS copies, MIN(received_at) AS received_at
FROM incident_feed GROUP BY submission_id HAVING COUNT(*) > 1
