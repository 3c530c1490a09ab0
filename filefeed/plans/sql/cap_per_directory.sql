-- At most 100 current files per remote directory, first by name.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY host, dir, name ORDER BY listed_at DESC, entry_id DESC) AS rn
           FROM remote_listing),
c AS (SELECT host, dir, name FROM r WHERE rn = 1 AND NOT is_dir AND NOT is_link),
k AS (SELECT *, row_number() OVER (PARTITION BY host, dir ORDER BY name COLLATE "C") AS rank FROM c)
SELECT host, dir, name, CAST(rank AS INT) AS rank FROM k WHERE rank <= 100
