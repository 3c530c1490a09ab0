-- Per host: files fetched successfully, mean and largest delay from first listing to first fetch.
WITH f AS (SELECT host, dir, name, min(listed_at) AS first_listed FROM remote_listing
           WHERE NOT is_dir AND NOT is_link GROUP BY ALL),
e AS (SELECT uri, min(event_at) AS fetched_at FROM transfer_events
      WHERE lower(event) = 'fetch' AND lower(outcome) = 'success' GROUP BY uri),
j AS (SELECT host, (epoch_us(fetched_at) - epoch_us(first_listed)) / 1000000 AS lag_s
      FROM f JOIN e ON e.uri = 'ftp://' || host || dir || '/' || name)
SELECT host, count(*) AS fetched, avg(lag_s) AS mean_lag_s, CAST(floor(max(lag_s)) AS BIGINT) AS max_lag_s
FROM j GROUP BY host
