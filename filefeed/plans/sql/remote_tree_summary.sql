-- Per host, its current tree: files, dirs, links, bytes, hidden entries and depth.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY host, dir, name ORDER BY listed_at DESC, entry_id DESC) AS rn
           FROM remote_listing),
c AS (SELECT * FROM r WHERE rn = 1)
SELECT host,
       count(*) FILTER (WHERE NOT is_dir AND NOT is_link) AS files,
       count(*) FILTER (WHERE is_dir AND NOT is_link) AS dirs,
       count(*) FILTER (WHERE is_link) AS links,
       coalesce(sum(size) FILTER (WHERE NOT is_dir AND NOT is_link), 0) AS bytes,
       count(*) FILTER (WHERE name LIKE '.%' OR len(list_filter(string_split(dir, '/'), lambda x: x LIKE '.%')) > 0) AS hidden,
       max(depth) AS max_depth
FROM c GROUP BY host
