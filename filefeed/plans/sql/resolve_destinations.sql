-- Target directory, final path and temporary dot name from each feed's template.
WITH f AS (SELECT DISTINCT file_id, feed, path, filename FROM landed_files),
d AS (SELECT f.file_id, f.filename, c.target_dir,
             regexp_replace(replace(replace(replace(c.target_dir, '${path}', chr(1)), '${feed}', chr(2)), '\', '/'),
                            '\$\{[^}]*\}', '', 'g') AS t, f.path, f.feed
      FROM f LEFT JOIN feed_config c USING (feed)),
e AS (SELECT file_id, filename, target_dir,
             regexp_replace(replace(replace(t, chr(1), replace(path, '\', '/')), chr(2), replace(feed, '\', '/')),
                            '/{2,}', '/', 'g') AS x FROM d)
SELECT file_id, CASE WHEN target_dir IS NOT NULL THEN (CASE WHEN x LIKE '%/' THEN x ELSE x || '/' END) END AS dir,
       CASE WHEN target_dir IS NOT NULL THEN (CASE WHEN x LIKE '%/' THEN x ELSE x || '/' END) || filename END AS final_path,
       CASE WHEN target_dir IS NOT NULL THEN (CASE WHEN x LIKE '%/' THEN x ELSE x || '/' END) || '.' || filename END AS temp_path
FROM e
