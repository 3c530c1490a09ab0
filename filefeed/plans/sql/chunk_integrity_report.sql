-- Piece coverage per transfer, counting uncovered byte positions one by one.
WITH c AS (SELECT * FROM file_chunks),
t AS (SELECT transfer_id, count(*) AS pieces, max(total_size) AS total_size,
             bool_or("offset" + length > total_size) AS overrun FROM c GROUP BY transfer_id),
rep AS (SELECT transfer_id, sum(n - 1) AS repeats FROM
          (SELECT transfer_id, "offset", bytes, count(*) AS n FROM c GROUP BY ALL) GROUP BY transfer_id),
con AS (SELECT transfer_id, count(*) FILTER (WHERE v >= 2) AS conflicts FROM
          (SELECT transfer_id, "offset", count(DISTINCT bytes) AS v FROM c GROUP BY ALL) GROUP BY transfer_id),
pos AS (SELECT transfer_id, unnest(range(0, total_size)) AS p FROM t),
miss AS (SELECT pos.transfer_id, count(*) FILTER (WHERE NOT EXISTS (
             SELECT 1 FROM c WHERE c.transfer_id = pos.transfer_id AND pos.p >= c."offset"
                               AND pos.p < c."offset" + c.length)) AS missing_bytes
         FROM pos GROUP BY pos.transfer_id)
SELECT t.transfer_id, pieces, repeats, conflicts, total_size, coalesce(missing_bytes, 0) AS missing_bytes,
       conflicts = 0 AND coalesce(missing_bytes, 0) = 0 AND NOT overrun AS complete
FROM t JOIN rep USING (transfer_id) JOIN con USING (transfer_id) LEFT JOIN miss USING (transfer_id)
