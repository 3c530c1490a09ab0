-- One current state per source path from the event log.
WITH e AS (SELECT DISTINCT * FROM transfer_events)
SELECT full_path,
       CASE WHEN bool_or(lower(event) = 'send' AND lower(outcome) = 'success') THEN 'done'
            WHEN bool_or(lower(event) = 'queue') THEN 'in_flight'
            WHEN bool_or(lower(event) = 'send' AND lower(outcome) = 'failure') THEN 'failed'
            ELSE 'received' END AS state,
       max(event_at AT TIME ZONE 'UTC') AS last_at, count(DISTINCT event_id) AS events
FROM e GROUP BY full_path
