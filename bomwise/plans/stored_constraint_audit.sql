-- Violations per table and rule of the declared keys, ranges, allowed values and lengths.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
v AS (
  SELECT 'product_master' AS table_name, 'unique key' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_master, ws GROUP BY upper(regexp_replace(pn, ws.pat, '', 'g')) HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'plant_site', 'unique key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM plant_site, ws GROUP BY upper(regexp_replace(site_code, ws.pat, '', 'g')) HAVING count(*) > 1))
  UNION ALL SELECT 'as_order', 'unique key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM as_order, ws GROUP BY upper(regexp_replace(order_key, ws.pat, '', 'g')) HAVING count(*) > 1))
  UNION ALL SELECT 'bom_master', 'unique key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM bom_master, ws
                                          GROUP BY upper(regexp_replace(parent_pn, ws.pat, '', 'g')), upper(regexp_replace(child_pkid, ws.pat, '', 'g')) HAVING count(*) > 1))
  UNION ALL SELECT 'inventory_master', 'unique key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM inventory_master, ws
                                          GROUP BY upper(regexp_replace(pkid, ws.pat, '', 'g')), upper(regexp_replace(plant_site, ws.pat, '', 'g')), snapshot_date HAVING count(*) > 1))
  UNION ALL SELECT 'as_order', 'order_qty > 0', (SELECT count(*) FROM as_order WHERE NOT (order_qty > 0))
  UNION ALL SELECT 'as_order', 'delivered_qty >= 0', (SELECT count(*) FROM as_order WHERE NOT (delivered_qty >= 0))
  UNION ALL SELECT 'as_order', 'order_status',
         (SELECT count(*) FROM as_order WHERE order_status IS NULL
                                             OR order_status NOT IN ('OPEN', 'URGENT', 'CLOSED', 'CANCELLED'))
  UNION ALL SELECT 'inventory_master', 'pkid_qty >= 0', (SELECT count(*) FROM inventory_master WHERE NOT (pkid_qty >= 0))
  UNION ALL SELECT 'bom_master', 'bom_qty > 0', (SELECT count(*) FROM bom_master WHERE NOT (bom_qty > 0))
  UNION ALL SELECT 'as_order', 'pn reference',
         (SELECT count(*) FROM as_order o, ws WHERE upper(regexp_replace(o.pn, ws.pat, '', 'g')) IS NULL OR upper(regexp_replace(o.pn, ws.pat, '', 'g')) NOT IN
             (SELECT upper(regexp_replace(pn, ws.pat, '', 'g')) FROM product_master, ws WHERE pn IS NOT NULL))
  UNION ALL SELECT 'purchase_order', 'length pkid', (SELECT count(*) FROM purchase_order WHERE length(pkid) > 50)
  UNION ALL SELECT 'purchase_order', 'length po_number', (SELECT count(*) FROM purchase_order WHERE length(po_number) > 50)
  UNION ALL SELECT 'purchase_order', 'length status', (SELECT count(*) FROM purchase_order WHERE length(status) > 50)
  UNION ALL SELECT 'purchase_order', 'length supplier', (SELECT count(*) FROM purchase_order WHERE length(supplier) > 100))
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
