-- Orders in status OPEN or URGENT (case-insensitive), pn normalised.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT order_key, upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn, order_qty, delivered_qty, order_date, order_status, urgent_flag
FROM as_order, ws WHERE upper(order_status) IN ('OPEN', 'URGENT')
