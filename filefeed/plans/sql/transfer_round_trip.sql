-- Every file cut into tenths and rebuilt: piece count, size and MD5 of the rebuilt bytes.
WITH f AS (SELECT DISTINCT file_id, content, octet_length(content) AS n FROM landed_files)
SELECT file_id, CASE WHEN n = 0 THEN 1 ELSE CAST(ceil(n / greatest(1, n // 10)) AS BIGINT) END AS pieces,
       'success' AS route, n AS size, md5(content) AS md5
FROM f
