-- Rebuilt files per transfer: success when distinct pieces tile the file exactly.
WITH u AS (SELECT transfer_id, "offset", bytes, max(length) AS length, max(total_size) AS total_size,
                  bool_or(octet_length(bytes) <> length) AS bad_len
           FROM file_chunks GROUP BY transfer_id, "offset", bytes),
o AS (SELECT *, lag("offset" + length) OVER (PARTITION BY transfer_id ORDER BY "offset") AS prev_end FROM u),
g AS (SELECT transfer_id, count(*) AS n, count(DISTINCT "offset") AS offs, bool_or(bad_len) AS bad,
             bool_or(coalesce(prev_end, 0) <> "offset") AS gap, max("offset" + length) AS e, max(total_size) AS ts,
             string_agg(hex(bytes), '' ORDER BY "offset") AS hx
      FROM o GROUP BY transfer_id),
names AS (SELECT transfer_id, min(filename) AS filename FROM file_chunks GROUP BY transfer_id)
SELECT transfer_id, filename,
       CASE WHEN n = offs AND NOT bad AND NOT gap AND e = ts THEN 'success' ELSE 'failure' END AS route,
       CASE WHEN n = offs AND NOT bad AND NOT gap AND e = ts THEN CAST(length(hx) / 2 AS BIGINT) END AS size,
       CASE WHEN n = offs AND NOT bad AND NOT gap AND e = ts THEN md5(unhex(hx)) END AS md5
FROM g JOIN names USING (transfer_id)
