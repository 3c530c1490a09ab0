-- Files whose first send failed, with attempts and recovery.
WITH e AS (SELECT DISTINCT * FROM transfer_events WHERE file_id IS NOT NULL AND lower(event) = 'send'),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY event_at, event_id) AS rn FROM e)
SELECT file_id, count(DISTINCT event_id) AS attempts, bool_or(lower(outcome) = 'success') AS recovered,
       min(event_at AT TIME ZONE 'UTC') AS first_at, max(event_at AT TIME ZONE 'UTC') AS last_at
FROM r GROUP BY file_id
HAVING max(CASE WHEN rn = 1 THEN lower(outcome) END) = 'failure'
