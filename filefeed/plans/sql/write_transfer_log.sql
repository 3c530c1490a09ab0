-- One arrival line per (file_id, landed_at): full path, comma, epoch milliseconds.
SELECT DISTINCT file_id, landed_at AT TIME ZONE 'UTC' AS landed_at,
       absolute_path || filename || ',' || CAST(epoch_us(landed_at) // 1000 AS VARCHAR) AS line
FROM landed_files
