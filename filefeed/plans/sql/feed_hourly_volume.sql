-- Files and bytes per feed and arrival hour with feed and overall subtotals.
WITH f AS (SELECT file_id, feed, size, min(landed_at AT TIME ZONE 'UTC') AS landed FROM landed_files GROUP BY ALL)
SELECT CASE grouping(feed, date_trunc('hour', landed)) WHEN 0 THEN 'hour' WHEN 1 THEN 'feed' ELSE 'all' END AS level,
       feed, date_trunc('hour', landed) AS hour, count(*) AS files, sum(size) AS bytes
FROM f GROUP BY ROLLUP (feed, date_trunc('hour', landed))
