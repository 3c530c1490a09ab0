-- Pieces of a tenth of each file (at least one byte; one empty piece for an empty file).
WITH f AS (SELECT DISTINCT file_id, content, octet_length(content) AS n FROM landed_files),
c AS (SELECT *, greatest(1, n // 10) AS c FROM f),
p AS (SELECT file_id, content, n, c,
             unnest(CASE WHEN n = 0 THEN [0] ELSE generate_series(0, n - 1, c) END) AS "offset" FROM c)
SELECT file_id, "offset", least(c, n - "offset") AS length, n AS total_size,
       md5(unhex(substr(hex(content), 2 * "offset" + 1, 2 * least(c, n - "offset")))) AS md5
FROM p
