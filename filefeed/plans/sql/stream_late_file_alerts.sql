-- Files whose first row lands more than 6 whole hours after their name time.
WITH f AS (SELECT file_id, min(landed_at AT TIME ZONE 'UTC') AS landed_at FROM landed_files GROUP BY file_id),
r AS (SELECT DISTINCT l.file_id, l.feed, l.filename, f.landed_at, regexp_extract(l.filename, '[0-9]{10,}', 0) AS s
      FROM landed_files l JOIN f ON f.file_id = l.file_id AND (l.landed_at AT TIME ZONE 'UTC') = f.landed_at),
t AS (SELECT *, CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END AS ts FROM r)
SELECT file_id, feed, filename, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(ts)) / 3600000000) AS BIGINT) AS lag_hours
FROM t WHERE ts IS NOT NULL AND floor((epoch_us(landed_at) - epoch_us(ts)) / 3600000000) > 6
