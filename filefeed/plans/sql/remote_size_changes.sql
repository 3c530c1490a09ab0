-- Consecutive polls of a remote file whose sizes differ.
WITH r AS (SELECT host, dir, name, listed_at AT TIME ZONE 'UTC' AS listed_at, size,
                  lag(listed_at AT TIME ZONE 'UTC') OVER w AS prev_listed_at, lag(size) OVER w AS prev_size
           FROM remote_listing WHERE NOT is_dir AND NOT is_link
           WINDOW w AS (PARTITION BY host, dir, name ORDER BY listed_at, entry_id))
SELECT host, dir, name, listed_at, prev_listed_at, prev_size, size FROM r
WHERE prev_size IS NOT NULL AND prev_size <> size
