-- Paths landed under two or more ids, with their distinct contents and landing span.
SELECT absolute_path || filename AS full_path, count(DISTINCT file_id) AS versions,
       count(DISTINCT content) AS contents,
       min(landed_at AT TIME ZONE 'UTC') AS first_landed, max(landed_at AT TIME ZONE 'UTC') AS last_landed
FROM landed_files GROUP BY 1 HAVING count(DISTINCT file_id) >= 2
