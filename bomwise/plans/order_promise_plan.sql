-- Every open order: in stock, buildable, or waiting for components that orders ranked before it take.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
scope AS (
  SELECT o.order_key, upper(regexp_replace(o.pn, ws.pat, '', 'g')) AS pn, o.order_qty, o.delivered_qty,
         o.order_date, o.urgent_flag
  FROM as_order o, ws WHERE upper(o.order_status) IN ('OPEN', 'URGENT')),
prod AS (
  SELECT upper(regexp_replace(p.pn, ws.pat, '', 'g')) AS pn, upper(regexp_replace(p.plant_site, ws.pat, '', 'g')) AS plant_site,
         p.customer, p.part_name, p.car_type
  FROM product_master p, ws),
stock AS (
  SELECT upper(regexp_replace(a.pn, ws.pat, '', 'g')) AS pn, sum(a.qty) AS as_total FROM as_inventory_master a, ws GROUP BY 1),
demand AS (
  SELECT s.*, p.plant_site, p.customer, p.part_name, p.car_type, greatest(s.order_qty - s.delivered_qty, 0) AS remaining,
         coalesce(st.as_total, 0) AS as_total
  FROM scope s JOIN prod p USING (pn) LEFT JOIN stock st USING (pn)),
alloc AS (
  SELECT *, remaining - CASE WHEN as_total <= 0 THEN 0 ELSE least(remaining, greatest(0, as_total - coalesce(sum(remaining) OVER (
           PARTITION BY pn ORDER BY order_date, CASE urgent_flag WHEN 'Y' THEN 0 WHEN 'N' THEN 1 ELSE 2 END, order_key,
                        plant_site, customer, part_name, car_type
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) END AS net,
         coalesce(urgent_flag, 'N') AS flag,
         CASE urgent_flag WHEN 'Y' THEN 0 WHEN 'N' THEN 1 ELSE 2 END AS urgency
  FROM demand),
bom AS (
  SELECT upper(regexp_replace(b.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(b.child_pkid, ws.pat, '', 'g')) AS child_pkid, CAST(b.bom_qty AS DECIMAL(18,6)) AS bom_qty
  FROM bom_master b, ws),
orders AS (
  SELECT order_key, plant_site, min(pn) AS pn, sum(net) AS net, min((order_date, urgency)) AS rank,
         bool_or(net > 0 AND pn IN (SELECT parent_pn FROM bom)) AS has_bom
  FROM alloc GROUP BY 1, 2),
snap AS (
  SELECT upper(regexp_replace(i.pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(i.plant_site, ws.pat, '', 'g')) AS plant_site,
         sum(i.pkid_qty) AS qty
  FROM inventory_master i, ws WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inventory_master) GROUP BY 1, 2),
needs AS (
  SELECT a.order_key, a.plant_site, b.child_pkid, sum(CAST(a.net AS DECIMAL(38,0)) * b.bom_qty) AS need
  FROM alloc a JOIN bom b ON a.pn = b.parent_pn WHERE a.net > 0 GROUP BY 1, 2, 3),
queued AS (
  SELECT n.*, o.rank, coalesce(s.qty, 0) AS stock,
         sum(n.need) OVER (PARTITION BY n.plant_site, n.child_pkid ORDER BY o.rank, n.order_key ROWS UNBOUNDED PRECEDING) AS until
  FROM needs n JOIN orders o USING (order_key, plant_site) LEFT JOIN snap s ON s.pkid = n.child_pkid AND s.plant_site = n.plant_site),
missing AS (SELECT order_key, plant_site, count(*) AS n FROM queued WHERE until > stock GROUP BY 1, 2)
SELECT o.order_key, o.plant_site, o.pn, CAST(o.net AS BIGINT) AS net_qty, coalesce(m.n, 0) AS missing_components,
       CASE WHEN o.net = 0 THEN 'in stock' WHEN NOT o.has_bom THEN 'no bom' WHEN m.n > 0 THEN 'waiting' ELSE 'buildable' END AS outcome
FROM orders o LEFT JOIN missing m USING (order_key, plant_site)
