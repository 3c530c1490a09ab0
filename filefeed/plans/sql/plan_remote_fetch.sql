-- Current visible remote files not fetched yet, at most 5000 per directory by name.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY host, dir, name ORDER BY listed_at DESC, entry_id DESC) AS rn
           FROM remote_listing),
c AS (SELECT * FROM r WHERE rn = 1 AND NOT is_dir AND NOT is_link AND name NOT LIKE '.%'
      AND len(list_filter(string_split(dir, '/'), lambda x: x LIKE '.%')) = 0),
done AS (SELECT DISTINCT uri FROM transfer_events WHERE lower(event) = 'fetch' AND outcome = 'success'),
n AS (SELECT c.*, row_number() OVER (PARTITION BY host, dir ORDER BY name) AS k FROM c
      WHERE 'ftp://' || host || dir || '/' || name NOT IN (SELECT uri FROM done))
SELECT host, dir, name, size, modified_at AT TIME ZONE 'UTC' AS modified_at, listed_at AT TIME ZONE 'UTC' AS listed_at
FROM n WHERE k <= 5000
