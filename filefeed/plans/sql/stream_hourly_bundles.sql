-- Arrival-hour bundles per feed that close 10 minutes behind the newest arrival.
WITH v AS (SELECT DISTINCT feed, file_id, size, absolute_path || filename AS p,
                  date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS window_start
           FROM landed_files WHERE filename NOT LIKE '.%'),
lim AS (SELECT max(landed_at AT TIME ZONE 'UTC') - INTERVAL 10 MINUTE AS wm FROM landed_files WHERE filename NOT LIKE '.%'),
ids AS (SELECT DISTINCT feed, window_start, file_id, size FROM v)
SELECT g.feed, g.window_start, g.window_start + INTERVAL 1 HOUR AS window_end, g.files, b.bytes, g.paths
FROM (SELECT feed, window_start, count(DISTINCT file_id) AS files, list_sort(list_distinct(list(p))) AS paths
      FROM v GROUP BY ALL) g
JOIN (SELECT feed, window_start, sum(size) AS bytes FROM ids GROUP BY ALL) b USING (feed, window_start), lim
WHERE g.window_start + INTERVAL 1 HOUR <= lim.wm
