-- The ten smallest pending full paths with each path's current file id.
WITH blocked AS (SELECT DISTINCT full_path FROM transfer_events
                 WHERE lower(event) = 'queue' OR (lower(event) = 'send' AND lower(outcome) = 'success')),
r AS (SELECT absolute_path || filename AS full_path, file_id,
             row_number() OVER (PARTITION BY absolute_path || filename ORDER BY landed_at DESC, file_id DESC) AS rn
      FROM landed_files),
p AS (SELECT full_path, file_id FROM r WHERE rn = 1 AND full_path NOT IN (SELECT full_path FROM blocked))
SELECT CAST(row_number() OVER (ORDER BY full_path) AS INT) AS rank, full_path, file_id
FROM p ORDER BY full_path LIMIT 10
