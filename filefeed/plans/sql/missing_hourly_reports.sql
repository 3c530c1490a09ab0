-- Hours with no report between each hourly station's first and last reported hour.
WITH f AS (
    SELECT DISTINCT filename, regexp_extract(filename, '[0-9]{10,}', 0) AS s
    FROM landed_files WHERE feed = 'SURF.HOURLY'
), r AS (
    SELECT DISTINCT coalesce(string_split(filename, '_')[4], '') AS station, date_trunc('hour', CASE WHEN length(s) IN (10, 12, 14, 17)
              AND CAST(substr(s, 9, 2) AS INT) < 24
              AND (length(s) < 12 OR CAST(substr(s, 11, 2) AS INT) < 60)
              AND (length(s) < 14 OR CAST(substr(s, 13, 2) AS INT) < 60)
         THEN try_cast(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) || ' ' || substr(s, 9, 2)
                       || ':' || (CASE WHEN length(s) >= 12 THEN substr(s, 11, 2) ELSE '00' END)
                       || ':' || (CASE WHEN length(s) >= 14 THEN substr(s, 13, 2) ELSE '00' END) AS TIMESTAMP)
              + (CASE WHEN length(s) = 17 THEN CAST(substr(s, 15, 3) AS INT) ELSE 0 END) * INTERVAL 1 MILLISECOND
    END) AS hour
    FROM f
), ok AS (SELECT * FROM r WHERE station <> '' AND hour IS NOT NULL),
span AS (SELECT station, min(hour) AS lo, max(hour) AS hi FROM ok GROUP BY station),
every AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT station, hour FROM every
EXCEPT
SELECT station, hour FROM ok
