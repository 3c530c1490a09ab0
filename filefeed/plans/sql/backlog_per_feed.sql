-- Landed files not sent successfully by 2026-03-10 09:30 UTC, per feed.
WITH f AS (SELECT file_id, feed, min(landed_at AT TIME ZONE 'UTC') AS landed FROM landed_files GROUP BY ALL),
sent AS (SELECT DISTINCT file_id FROM transfer_events
         WHERE file_id IS NOT NULL AND lower(event) = 'send' AND outcome = 'success'
           AND (event_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-03-10 09:30:00')
SELECT feed, count(*) AS pending, min(landed) AS oldest,
       CAST(floor((epoch_us(TIMESTAMP '2026-03-10 09:30:00') - epoch_us(min(landed))) / 1000000) AS BIGINT) AS age_s
FROM f WHERE landed <= TIMESTAMP '2026-03-10 09:30:00' AND file_id NOT IN (SELECT file_id FROM sent)
GROUP BY feed
