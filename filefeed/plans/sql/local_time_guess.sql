-- Name time shifted by 8 hours when it lags 2026-03-10 09:30 UTC by more than 6 whole hours.
WITH f AS (SELECT DISTINCT file_id, regexp_extract(filename, '[0-9]{10,}', 0) AS s FROM landed_files),
t AS (SELECT file_id, CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END AS ts FROM f),
g AS (SELECT file_id, CASE WHEN floor((epoch_us(TIMESTAMP '2026-03-10 09:30:00') - epoch_us(ts)) / 3600000000) > 6
                           THEN ts + INTERVAL 8 HOUR ELSE ts END AS lt FROM t)
SELECT file_id, coalesce(strftime(lt, '%Y-%m-%d %H:%M:%S.%g'), '') AS data_time FROM g
