-- Units of each product buildable from component stock at its own site, largest first.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
prod AS (
  SELECT upper(regexp_replace(p.pn, ws.pat, '', 'g')) AS pn, upper(regexp_replace(p.plant_site, ws.pat, '', 'g')) AS plant_site,
         p.customer, p.part_name
  FROM product_master p, ws),
bom AS (
  SELECT upper(regexp_replace(b.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(b.child_pkid, ws.pat, '', 'g')) AS child_pkid,
         CAST(b.bom_qty AS DECIMAL(18,6)) AS q, b.bom_qty AS qd
  FROM bom_master b, ws),
snap AS (
  SELECT upper(regexp_replace(i.pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(i.plant_site, ws.pat, '', 'g')) AS plant_site,
         sum(i.pkid_qty) AS qty
  FROM inventory_master i, ws WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inventory_master) GROUP BY 1, 2),
lines AS (
  SELECT p.pn, p.part_name, p.customer, p.plant_site, b.child_pkid, CAST(coalesce(s.qty, 0) AS BIGINT) AS stock, b.q, b.qd,
         CASE WHEN b.q <= 0 THEN 0 ELSE CAST((CAST(coalesce(s.qty, 0) AS HUGEINT) * 1000000) // CAST(b.q * 1000000 AS HUGEINT) AS BIGINT) END AS units
  FROM prod p JOIN bom b ON p.pn = b.parent_pn LEFT JOIN snap s ON s.pkid = b.child_pkid AND s.plant_site = p.plant_site),
per AS (
  SELECT pn, part_name, customer, plant_site, min(units) AS producible_qty,
         arg_min(child_pkid, (units, child_pkid)) AS limiting_pkid,
         string_agg(child_pkid || ': ' || stock || '/' ||
                    CASE WHEN qd = floor(qd) THEN CAST(CAST(qd AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(qd AS VARCHAR) END,
                    ' | ' ORDER BY child_pkid, stock, qd) AS component_status
  FROM lines GROUP BY pn, part_name, customer, plant_site)
SELECT pn, part_name, customer, plant_site, producible_qty, limiting_pkid, component_status,
       CAST(row_number() OVER (ORDER BY producible_qty DESC, pn, plant_site, part_name, customer) AS BIGINT) AS rank
FROM per WHERE producible_qty > 0
