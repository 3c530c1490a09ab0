-- Files logged as sent against the destination listing, one row per path.
WITH last AS (SELECT DISTINCT file_id, feed, path, filename, size, landed_at FROM landed_files
              QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY landed_at DESC) = 1),
placed AS (SELECT l.file_id, l.size, regexp_replace(replace(replace(replace(c.target_dir, '${path}', l.path), '${feed}', l.feed),
                  '\', '/') || '/', '/{2,}', '/', 'g') || l.filename AS path
           FROM last l JOIN feed_config c USING (feed)
           WHERE file_id IN (SELECT file_id FROM transfer_events WHERE lower(event) = 'send' AND lower(outcome) = 'success')),
listed AS (SELECT dir || CASE WHEN dir LIKE '%/' THEN '' ELSE '/' END || filename AS path, size FROM target_listing WHERE NOT is_dir
           QUALIFY row_number() OVER (PARTITION BY dir || CASE WHEN dir LIKE '%/' THEN '' ELSE '/' END || filename
                                      ORDER BY modified_at DESC, size DESC) = 1),
paths AS (SELECT path FROM placed UNION SELECT path FROM listed)
SELECT p.path, (SELECT count(*) FROM placed s WHERE s.path = p.path) AS sent, l.size AS listed_size,
       CASE WHEN l.path IS NULL THEN 'missing' WHEN p.path NOT IN (SELECT path FROM placed) THEN 'unexpected'
            WHEN EXISTS (SELECT 1 FROM placed s WHERE s.path = p.path AND s.size = l.size) THEN 'match' ELSE 'damaged' END AS status
FROM paths p LEFT JOIN listed l ON l.path = p.path
