-- Each order's file found ignoring case; smallest matching name wins.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY host, dir, name ORDER BY listed_at DESC, entry_id DESC) AS rn
           FROM remote_listing),
c AS (SELECT * FROM r WHERE rn = 1 AND NOT is_dir AND NOT is_link),
m AS (SELECT o.order_id, c.name, c.size, c.modified_at AT TIME ZONE 'UTC' AS modified_at,
             row_number() OVER (PARTITION BY o.order_id ORDER BY c.name COLLATE "C") AS k
      FROM fetch_orders o JOIN c ON c.host = o.host AND c.dir = regexp_replace(o.dir, '/$', '')
                               AND lower(c.name) = lower(o.name))
SELECT o.order_id, m.name AS matched_name, m.size, m.modified_at
FROM fetch_orders o LEFT JOIN m ON m.order_id = o.order_id AND m.k = 1
