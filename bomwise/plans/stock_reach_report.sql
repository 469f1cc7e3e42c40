-- Days that each site's component stock lasts at the demand of the 365 days before 2024-12-17, and its last order.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
prod AS (
  SELECT upper(regexp_replace(p.pn, ws.pat, '', 'g')) AS pn, upper(regexp_replace(p.plant_site, ws.pat, '', 'g')) AS plant_site,
         p.customer, p.part_name, p.car_type
  FROM product_master p, ws),
bom AS (
  SELECT upper(regexp_replace(b.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(b.child_pkid, ws.pat, '', 'g')) AS child_pkid, CAST(b.bom_qty AS DECIMAL(18,6)) AS bom_qty
  FROM bom_master b, ws),
snap AS (
  SELECT upper(regexp_replace(i.pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(i.plant_site, ws.pat, '', 'g')) AS plant_site,
         sum(i.pkid_qty) AS qty
  FROM inventory_master i, ws WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inventory_master) GROUP BY 1, 2),
used AS (
  SELECT b.child_pkid AS pkid, p.plant_site, max(o.order_date) AS last_order_date,
         sum(CASE WHEN o.order_date >= DATE '2023-12-18' THEN CAST(o.order_qty AS DECIMAL(38,0)) * b.bom_qty END) AS year_qty
  FROM as_order o, ws JOIN prod p ON p.pn = upper(regexp_replace(o.pn, ws.pat, '', 'g')) JOIN bom b ON b.parent_pn = p.pn
  WHERE coalesce(upper(o.order_status), '') <> 'CANCELLED' AND o.order_date < DATE '2024-12-17' GROUP BY 1, 2)
SELECT s.pkid, s.plant_site, CAST(s.qty AS BIGINT) AS pkid_qty, CAST(coalesce(u.year_qty, 0) AS DECIMAL(38,6)) AS year_qty, u.last_order_date,
       CASE WHEN u.year_qty > 0 THEN 365.0 * s.qty / CAST(u.year_qty AS DOUBLE) END AS days_left
FROM snap s LEFT JOIN used u USING (pkid, plant_site)
