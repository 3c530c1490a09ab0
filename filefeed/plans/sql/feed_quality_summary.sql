-- Rows, exact repeats and defect counts per feed.
WITH r AS (SELECT feed, count(*) AS rows,
                  count(*) - count(DISTINCT (file_id, feed, filename, path, absolute_path, size, modified_at, created_at,
                                             accessed_at, landed_at, owner, grp, permissions, mime_type, md5(content),
                                             CAST(attributes AS VARCHAR), attributes IS NULL)) AS repeats
           FROM landed_files GROUP BY feed),
f AS (SELECT DISTINCT file_id, feed, filename, size, mime_type, permissions,
             regexp_extract(filename, '[0-9]{10,}', 0) AS s FROM landed_files),
t AS (SELECT *, CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END AS name_ts,
             regexp_full_match(coalesce(permissions, ''), '[rwx-]{9}')
             OR (regexp_full_match(coalesce(permissions, ''), '[0-7]+') AND length(ltrim(permissions, '0')) <= 11
                 AND list_reduce(list_transform(string_split(permissions, ''), lambda c: try_cast(c AS HUGEINT)),
                                 lambda a, b: a * 8 + b) <= 2147483647) AS perm_ok
      FROM f),
d AS (SELECT feed, count(DISTINCT file_id) AS files,
             count(DISTINCT file_id) FILTER (WHERE mime_type IS NULL) AS no_mime,
             count(DISTINCT file_id) FILTER (WHERE NOT coalesce(perm_ok, false)) AS bad_permissions,
             count(DISTINCT file_id) FILTER (WHERE name_ts IS NULL) AS no_time,
             count(DISTINCT file_id) FILTER (WHERE filename LIKE '.%') AS hidden,
             count(DISTINCT file_id) FILTER (WHERE size = 0) AS empty
      FROM t GROUP BY feed)
SELECT feed, rows, repeats, files, no_mime, bad_permissions, no_time, hidden, empty FROM r JOIN d USING (feed)
