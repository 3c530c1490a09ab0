-- Existing entries, arriving names and quota use per feed and target directory.
WITH f AS (SELECT DISTINCT feed, path, filename FROM landed_files),
d AS (SELECT f.feed, f.filename, c.max_files,
             regexp_replace(replace(replace(c.target_dir, '${path}', f.path), '${feed}', f.feed), '/{2,}', '/', 'g') AS x
      FROM f JOIN feed_config c USING (feed)),
a AS (SELECT DISTINCT feed, CASE WHEN x LIKE '%/' THEN x ELSE x || '/' END AS dir, filename, max_files FROM d),
ex AS (SELECT DISTINCT CASE WHEN dir LIKE '%/' THEN dir ELSE dir || '/' END AS dir, filename FROM target_listing),
exn AS (SELECT dir, count(*) AS existing FROM ex GROUP BY dir)
SELECT a.feed, a.dir, coalesce(exn.existing, 0) AS existing, count(*) AS incoming,
       count(*) FILTER (WHERE ex.filename IS NULL) AS new_names, max(a.max_files) AS max_files,
       coalesce(max(a.max_files) IS NOT NULL
                AND coalesce(exn.existing, 0) + count(*) FILTER (WHERE ex.filename IS NULL) > max(a.max_files), false) AS over
FROM a LEFT JOIN ex ON ex.dir = a.dir AND ex.filename = a.filename LEFT JOIN exn ON exn.dir = a.dir
GROUP BY a.feed, a.dir, exn.existing
