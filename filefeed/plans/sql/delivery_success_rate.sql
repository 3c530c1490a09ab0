-- Files received per feed and day of first receipt, and how many were sent successfully.
WITH e AS (SELECT DISTINCT * FROM transfer_events WHERE file_id IS NOT NULL),
f AS (SELECT file_id, min(event_at AT TIME ZONE 'UTC') FILTER (WHERE lower(event) = 'receive') AS received,
             bool_or(lower(event) = 'send' AND outcome = 'success') AS sent
      FROM e GROUP BY file_id),
feeds AS (SELECT DISTINCT file_id, feed FROM landed_files)
SELECT feeds.feed, CAST(received AS DATE) AS day, count(*) AS received,
       count(*) FILTER (WHERE sent) AS sent, count(*) FILTER (WHERE sent) / count(*) AS rate
FROM f LEFT JOIN feeds USING (file_id) WHERE received IS NOT NULL GROUP BY ALL
