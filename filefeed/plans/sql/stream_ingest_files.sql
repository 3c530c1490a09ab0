-- Each visible full path once: its earliest row (ties: smaller file_id).
WITH r AS (SELECT *, absolute_path || filename AS full_path,
                  row_number() OVER (PARTITION BY absolute_path || filename ORDER BY landed_at, file_id) AS rn
           FROM landed_files WHERE regexp_full_match(filename, '[^.].*'))
SELECT file_id, feed, full_path, size, modified_at AT TIME ZONE 'UTC' AS modified_at,
       landed_at AT TIME ZONE 'UTC' AS landed_at FROM r WHERE rn = 1
