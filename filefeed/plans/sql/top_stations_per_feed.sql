-- The five stations with most files per feed.
WITH f AS (SELECT DISTINCT file_id, feed, coalesce(string_split(filename, '_')[4], '') AS station FROM landed_files),
c AS (SELECT feed, station, count(*) AS files FROM f WHERE station <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY files DESC, station) AS rank FROM c)
SELECT feed, CAST(rank AS INT) AS rank, station, files FROM r WHERE rank <= 5
