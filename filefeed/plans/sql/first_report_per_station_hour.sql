-- First report to arrive per feed, station and observation hour, and how many followed.
WITH f AS (
    SELECT file_id, feed, filename, min(landed_at AT TIME ZONE 'UTC') AS landed,
           regexp_extract(filename, '[0-9]{10,}', 0) AS s
    FROM landed_files GROUP BY file_id, feed, filename
), t AS (
    SELECT *, coalesce(string_split(filename, '_')[4], '') AS station, date_trunc('hour', CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END) AS obs_hour FROM f
), r AS (
    SELECT *, row_number() OVER (PARTITION BY feed, station, obs_hour ORDER BY landed, file_id) AS rn,
           count(*) OVER (PARTITION BY feed, station, obs_hour) AS n,
           count(*) FILTER (WHERE upper(filename) LIKE '%-CC%') OVER (PARTITION BY feed, station, obs_hour) AS corr
    FROM t WHERE station <> '' AND obs_hour IS NOT NULL
)
SELECT feed, station, obs_hour, file_id AS first_id, landed AS first_landed, n - 1 AS later, corr AS corrections
FROM r WHERE rn = 1
