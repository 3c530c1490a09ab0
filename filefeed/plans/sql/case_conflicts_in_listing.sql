-- Directories holding current file names that differ only in case.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY host, dir, name ORDER BY listed_at DESC, entry_id DESC) AS rn
           FROM remote_listing),
c AS (SELECT host, dir, name FROM r WHERE rn = 1 AND NOT is_dir AND NOT is_link),
g AS (SELECT host, dir, lower(name) AS lower_name, list_sort(list_distinct(list(name))) AS names
      FROM c GROUP BY ALL)
SELECT host, dir, lower_name, names, names[1] AS winner FROM g WHERE len(names) >= 2
