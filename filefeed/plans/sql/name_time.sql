-- Name time per file: rendered text by stamp length and the UTC instant.
WITH f AS (
    SELECT DISTINCT file_id, filename, regexp_extract(filename, '[0-9]{10,}', 0) AS s FROM landed_files
), t AS (SELECT file_id, s, CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END AS name_ts FROM f)
SELECT file_id,
       CASE WHEN name_ts IS NOT NULL THEN
           substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
           || (CASE WHEN length(s) >= 12 THEN ':' || substr(s, 11, 2) ELSE '' END)
           || (CASE WHEN length(s) >= 14 THEN ':' || substr(s, 13, 2) ELSE '' END)
           || (CASE WHEN length(s) = 17 THEN ':' || substr(s, 15, 3) ELSE '' END)
       END AS time,
       name_ts
FROM t
