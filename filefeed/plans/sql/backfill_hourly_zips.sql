-- Every current visible file into its feed's bundle for the hour of its modify time.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY absolute_path || filename ORDER BY landed_at DESC, file_id DESC) AS rn
           FROM landed_files),
c AS (SELECT *, strftime(date_trunc('hour', modified_at AT TIME ZONE 'UTC'), '%Y%m%d%H%M%S') || '.zip' AS bundle
      FROM r WHERE rn = 1 AND filename NOT LIKE '.%'),
n AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY feed, bundle, filename) > 1 THEN path || filename
                     ELSE filename END AS entry FROM c)
SELECT feed, bundle, count(*) AS members, sum(size) AS bytes, list_sort(list(entry)) AS entries
FROM n GROUP BY feed, bundle
