-- Files, corrections and distinct correction codes per feed and station.
WITH f AS (SELECT DISTINCT file_id, feed, filename FROM landed_files)
SELECT feed, coalesce(string_split(filename, '_')[4], '') AS station, count(*) AS files,
       count(*) FILTER (WHERE upper(filename) LIKE '%-CC%') AS corrections,
       coalesce(list_sort(list_distinct(list(substr(upper(filename), instr(upper(filename), '-CC') + 1, 3))
                FILTER (WHERE upper(filename) LIKE '%-CC%'))), []) AS codes
FROM f GROUP BY ALL
