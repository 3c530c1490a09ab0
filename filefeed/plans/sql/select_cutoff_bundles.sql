-- Current, visible files modified before 2026-03-10 09:00, into the 08:00 bundle.
WITH r AS (SELECT *, absolute_path || filename AS full_path,
                  row_number() OVER (PARTITION BY absolute_path || filename ORDER BY landed_at DESC, file_id DESC) AS rn
           FROM landed_files)
SELECT file_id, feed, full_path, '20260310080000.zip' AS bundle FROM r
WHERE rn = 1 AND filename NOT LIKE '.%' AND (modified_at AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-10 09:00:00'
