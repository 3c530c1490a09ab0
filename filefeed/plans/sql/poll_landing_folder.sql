-- Each visible file at its first full minute five minutes after its change, unless replaced by then.
WITH f AS (SELECT DISTINCT file_id, absolute_path || filename AS full_path, landed_at, modified_at, content
           FROM landed_files WHERE filename NOT LIKE '.%'
           QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY landed_at) = 1),
p AS (SELECT *, CASE WHEN date_trunc('minute', ready) = ready THEN ready ELSE date_trunc('minute', ready) + INTERVAL 1 MINUTE END AS polled_at
      FROM (SELECT *, greatest(landed_at, modified_at + INTERVAL 5 MINUTE) AS ready FROM f))
SELECT file_id, full_path, polled_at, octet_length(content) AS size, md5(content) AS md5 FROM p
WHERE NOT EXISTS (SELECT 1 FROM p later WHERE later.full_path = p.full_path AND later.landed_at <= p.polled_at
                  AND (later.landed_at > p.landed_at OR (later.landed_at = p.landed_at AND later.file_id > p.file_id)))
