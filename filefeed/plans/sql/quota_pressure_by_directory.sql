-- The first file that finds its directory's quota reached, by counting names per file.
WITH f AS (SELECT DISTINCT file_id, feed, path, filename, landed_at FROM landed_files
           QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY landed_at) = 1),
ex AS (SELECT DISTINCT dir || CASE WHEN dir LIKE '%/' THEN '' ELSE '/' END AS dir, filename FROM target_listing),
p AS (SELECT f.*, c.max_files, regexp_replace(replace(replace(replace(c.target_dir, '${path}', f.path), '${feed}', f.feed),
             '\', '/') || '/', '/{2,}', '/', 'g') AS dir, c.create_dirs FROM f JOIN feed_config c USING (feed)),
k AS (SELECT * FROM p WHERE create_dirs OR dir IN (SELECT dir FROM ex)),
n AS (SELECT dir, filename, landed_at, file_id FROM k WHERE (dir, filename) NOT IN (SELECT (dir, filename) FROM ex)
      QUALIFY row_number() OVER (PARTITION BY dir, filename ORDER BY landed_at, file_id) = 1),
e AS (SELECT dir, count(*) AS existing FROM ex GROUP BY dir),
found AS (SELECT k.dir, k.file_id, k.landed_at, k.max_files, coalesce(any_value(e.existing), 0) AS existing,
                 coalesce(any_value(e.existing), 0) + count(n.file_id) AS found
          FROM k LEFT JOIN e ON e.dir = k.dir
          LEFT JOIN n ON n.dir = k.dir AND (n.landed_at < k.landed_at OR (n.landed_at = k.landed_at AND n.file_id < k.file_id))
          GROUP BY ALL)
SELECT dir, any_value(existing) AS existing,
       date_trunc('hour', arg_min(landed_at, (landed_at, file_id)) FILTER (found >= max_files)) AS refused_hour,
       arg_min(max_files, (landed_at, file_id)) FILTER (found >= max_files) AS max_files, max(found) + 1 AS needed
FROM found GROUP BY dir
