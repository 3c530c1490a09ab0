-- Station and unvalidated observation time from fixed token positions.
WITH f AS (SELECT DISTINCT file_id, string_split(filename, '_') AS tok FROM landed_files),
t AS (SELECT file_id, coalesce(tok[4], '') AS station, coalesce(tok[5], '') AS t4 FROM f)
SELECT file_id, station,
       CASE WHEN length(t4) >= 14 THEN substr(t4, 1, 4) || '-' || substr(t4, 5, 2) || '-' || substr(t4, 7, 2) || ' '
            || substr(t4, 9, 2) || ':' || substr(t4, 11, 2) || ':' || substr(t4, 13, 2) ELSE '' END AS obs_time,
       station <> '' AND length(t4) >= 14 AS name_ok
FROM t
