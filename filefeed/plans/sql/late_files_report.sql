-- Files per feed and observation day, those two or more hours late, and the largest delay.
WITH f AS (
    SELECT file_id, feed, filename, min(landed_at AT TIME ZONE 'UTC') AS landed,
           regexp_extract(filename, '[0-9]{10,}', 0) AS s
    FROM landed_files GROUP BY file_id, feed, filename
), t AS (SELECT *, CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END AS name_ts FROM f)
SELECT feed, CAST(name_ts AS DATE) AS obs_day, count(*) AS files,
       count(*) FILTER (WHERE landed - name_ts >= INTERVAL 2 HOUR) AS late,
       CAST(floor(max(epoch_us(landed) - epoch_us(name_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM t WHERE name_ts IS NOT NULL
GROUP BY ALL
