-- Messages, null values and value bytes per cluster and topic, one message per file.
WITH f AS (SELECT DISTINCT file_id, feed, filename, content FROM landed_files),
m AS (SELECT f.*, coalesce(c.structured = '1', false) AS st, upper(filename) LIKE '%-CC%' AS corr,
             coalesce(c.topic, f.feed) AS feed_topic
      FROM f LEFT JOIN feed_config c USING (feed)),
r AS (SELECT CASE WHEN NOT st AND corr THEN 'corrections' ELSE 'main' END AS cluster,
             CASE WHEN corr THEN 'corrections' ELSE feed_topic END AS topic,
             CASE WHEN st OR corr THEN content END AS value FROM m)
SELECT cluster, topic, count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS value_bytes
FROM r GROUP BY ALL
