-- Outgoing request per notification: method, URL with form-encoded query, content type, body.
WITH r AS (SELECT request_id, upper(method) AS m, body_format, url,
                  list_sort(list_filter(coalesce(map_entries(params), []), lambda e: e.value IS NOT NULL)) AS pairs
           FROM outbound_requests),
e AS (SELECT *, array_to_string(list_transform(pairs, lambda p:
                  replace(replace(replace(url_encode(p.key), '%20', '+'), '~', '%7E'), '%2A', '*') || '='
                  || replace(replace(replace(url_encode(p.value), '%20', '+'), '~', '%7E'), '%2A', '*')), '&') AS enc,
             CAST(to_json(map_from_entries(pairs)) AS VARCHAR) AS js
      FROM r)
SELECT request_id,
       CASE WHEN m IN ('GET', 'POST', 'PUT') THEN 'success' ELSE 'failure' END AS route,
       CASE WHEN m IN ('GET', 'POST', 'PUT') THEN m END AS method,
       CASE WHEN m = 'GET' THEN (CASE WHEN len(pairs) > 0 THEN url || (CASE WHEN url LIKE '%?%' THEN '&' ELSE '?' END) || enc
                                     ELSE url END)
            WHEN m IN ('POST', 'PUT') THEN url END AS full_url,
       CASE WHEN m = 'PUT' OR (m = 'POST' AND body_format = 'json') THEN 'application/json; charset=UTF-8'
            WHEN m = 'POST' THEN 'application/x-www-form-urlencoded' END AS content_type,
       CASE WHEN m = 'PUT' OR (m = 'POST' AND body_format = 'json') THEN js WHEN m = 'POST' THEN enc END AS body
FROM e
