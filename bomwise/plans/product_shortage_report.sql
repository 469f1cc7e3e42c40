-- Report R1: open demand per product line with A/S stock by location and the short components.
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
         coalesce(urgent_flag, 'N') AS flag
  FROM demand),
bom AS (
  SELECT upper(regexp_replace(b.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(b.child_pkid, ws.pat, '', 'g')) AS child_pkid, CAST(b.bom_qty AS DECIMAL(18,6)) AS bom_qty
  FROM bom_master b, ws),
exploded AS (
  SELECT b.child_pkid AS pkid, a.plant_site, a.flag, CAST(a.net AS DECIMAL(38,0)) * b.bom_qty AS required
  FROM alloc a JOIN bom b ON a.pn = b.parent_pn WHERE a.net > 0),
need AS (
  SELECT pkid, plant_site, CAST(sum(required) AS DECIMAL(38,6)) AS required_qty FROM exploded GROUP BY 1, 2),
urgent AS (SELECT pkid, bool_or(flag = 'Y') AS is_urgent FROM exploded GROUP BY 1),
snap AS (
  SELECT upper(regexp_replace(i.pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(i.plant_site, ws.pat, '', 'g')) AS plant_site,
         sum(i.pkid_qty) AS qty
  FROM inventory_master i, ws WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inventory_master) GROUP BY 1, 2),
shortage AS (
  SELECT n.pkid, n.plant_site, n.required_qty, CAST(coalesce(s.qty, 0) AS BIGINT) AS stock_qty,
         CAST(greatest(n.required_qty - coalesce(s.qty, 0), 0) AS DECIMAL(38,6)) AS shortage_qty,
         n.required_qty - coalesce(s.qty, 0) > 0 AS is_short, u.is_urgent
  FROM need n LEFT JOIN snap s USING (pkid, plant_site) JOIN urgent u USING (pkid)),
summary AS (
  SELECT flag AS urgent_flag, customer, plant_site, order_status, car_type, part_name, pn,
         CAST(sum(order_qty) AS BIGINT) AS total_order_qty, CAST(sum(delivered_qty) AS BIGINT) AS total_delivered_qty,
         CAST(sum(net) AS BIGINT) AS total_net_qty
  FROM (SELECT a.*, o.order_status FROM alloc a JOIN as_order o USING (order_key))
  GROUP BY ALL),
shorts AS (
  SELECT a.customer, a.plant_site, o.order_status, a.pn,
         count(DISTINCT CASE WHEN s.is_short THEN b.child_pkid END) AS cnt,
         coalesce(string_agg(DISTINCT CASE WHEN s.is_short THEN b.child_pkid END, ', '
                             ORDER BY CASE WHEN s.is_short THEN b.child_pkid END), '') AS lst
  FROM alloc a JOIN as_order o USING (order_key) JOIN bom b ON a.pn = b.parent_pn
       LEFT JOIN shortage s ON s.pkid = b.child_pkid AND s.plant_site = a.plant_site
  WHERE a.net > 0 GROUP BY ALL),
loc AS (
  SELECT upper(regexp_replace(a.pn, ws.pat, '', 'g')) AS pn,
         sum(CASE WHEN location = '114(A/S창고)' THEN qty ELSE 0 END) AS as_114,
         sum(CASE WHEN location = '114C(천안 A/S창고)' THEN qty ELSE 0 END) AS as_114c,
         sum(CASE WHEN location = '114R(부산 A/S창고)' THEN qty ELSE 0 END) AS as_114r,
         sum(CASE WHEN location = '111H(HMC창고)' THEN qty ELSE 0 END) AS as_111h,
         sum(CASE WHEN location = '운송중(927SF)' THEN qty ELSE 0 END) AS as_927sf,
         sum(CASE WHEN location = '운송중(111S)' THEN qty ELSE 0 END) AS as_111s,
         sum(CASE WHEN location = '운송중(DEY)' THEN qty ELSE 0 END) AS as_dey
  FROM as_inventory_master a, ws GROUP BY 1)
SELECT m.urgent_flag, m.customer, m.plant_site, m.car_type, m.part_name, m.pn, m.order_status,
       m.total_order_qty, m.total_delivered_qty,
       CAST(coalesce(l.as_114, 0) AS BIGINT) AS as_114, CAST(coalesce(l.as_114c, 0) AS BIGINT) AS as_114c,
       CAST(coalesce(l.as_114r, 0) AS BIGINT) AS as_114r, CAST(coalesce(l.as_111h, 0) AS BIGINT) AS as_111h,
       CAST(coalesce(l.as_927sf, 0) AS BIGINT) AS as_927sf, CAST(coalesce(l.as_111s, 0) AS BIGINT) AS as_111s,
       CAST(coalesce(l.as_dey, 0) AS BIGINT) AS as_dey,
       m.total_net_qty AS net_remaining_qty,
       CAST(CASE WHEN m.total_net_qty = 0 THEN 0 ELSE sh.cnt END AS BIGINT) AS short_pkid_count,
       CASE WHEN m.total_net_qty = 0 THEN '' ELSE sh.lst END AS short_pkids
FROM summary m
LEFT JOIN shorts sh ON sh.customer = m.customer AND sh.plant_site = m.plant_site
                   AND sh.order_status = m.order_status AND sh.pn = m.pn
LEFT JOIN loc l ON l.pn = m.pn
