-- Each feed's bundle for the hour before 2026-03-10 09:30 UTC, by its bundle mode.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY absolute_path || filename ORDER BY landed_at DESC, file_id DESC) AS rn
           FROM landed_files),
c AS (SELECT r.*, cfg.bundle_mode FROM r LEFT JOIN feed_config cfg USING (feed)
      WHERE rn = 1 AND filename NOT LIKE '.%'),
s AS (SELECT * FROM c WHERE (bundle_mode = 'times' AND (modified_at AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-10 09:00:00')
                         OR (coalesce(bundle_mode, '') <> 'times'
                             AND regexp_extract(filename, '[0-9]{14}', 0) = '20260310080000')),
n AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY feed, filename) > 1 THEN path || filename
                     ELSE filename END AS entry FROM s)
SELECT feed, '20260310080000.zip' AS bundle, count(*) AS members, sum(size) AS bytes, list_sort(list(entry)) AS entries
FROM n GROUP BY feed
