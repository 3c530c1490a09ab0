-- Landing paths neither queued nor already sent successfully.
WITH blocked AS (SELECT DISTINCT full_path FROM transfer_events
                 WHERE lower(event) = 'queue' OR (lower(event) = 'send' AND lower(outcome) = 'success'))
SELECT absolute_path || filename AS full_path, count(DISTINCT file_id) AS files
FROM landed_files WHERE absolute_path || filename NOT IN (SELECT full_path FROM blocked)
GROUP BY 1
