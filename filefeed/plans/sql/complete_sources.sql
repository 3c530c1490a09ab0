-- Keep, move or delete per fetch order, only for committed fetches.
WITH o AS (SELECT *, 'ftp://' || host || regexp_replace(dir, '/+$', '') || '/' || name AS uri FROM fetch_orders),
c AS (SELECT DISTINCT uri FROM transfer_events WHERE lower(event) = 'fetch' AND outcome = 'success')
SELECT order_id, o.uri,
       CASE WHEN c.uri IS NULL THEN 'keep'
            WHEN completion = 'Move File' AND move_to IS NOT NULL THEN 'move'
            WHEN completion = 'Delete File' THEN 'delete' ELSE 'keep' END AS action,
       CASE WHEN c.uri IS NOT NULL AND completion = 'Move File' AND move_to IS NOT NULL
            THEN regexp_replace(move_to, '/+$', '') || '/' || name END AS target
FROM o LEFT JOIN c ON c.uri = o.uri
