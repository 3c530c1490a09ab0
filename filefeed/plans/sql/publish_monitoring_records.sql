-- One monitoring message per file, keyed by feed.
SELECT 'monitoring' AS topic, count(DISTINCT file_id) AS messages, count(DISTINCT feed) AS keys FROM landed_files
