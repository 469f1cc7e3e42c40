-- Report R2: every short component with sites, totals, per-site demand and stock, and substitutes.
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
totals AS (
  SELECT pkid, CAST(sum(required_qty) AS DECIMAL(38,6)) AS total_required,
         CAST(sum(shortage_qty) AS DECIMAL(38,6)) AS total_shortage, bool_or(is_urgent) AS is_urgent,
         coalesce(string_agg(CASE WHEN shortage_qty > 0 THEN plant_site END, ', '
                             ORDER BY CASE WHEN shortage_qty > 0 THEN plant_site END), '') AS shortage_sites
  FROM shortage GROUP BY pkid),
dm AS (SELECT pkid,
       CAST(coalesce(sum(CASE WHEN plant_site = 'VARDA' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_VARDA,
       CAST(coalesce(sum(CASE WHEN plant_site = 'KELTO' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_KELTO,
       CAST(coalesce(sum(CASE WHEN plant_site = 'MOSRA' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_MOSRA,
       CAST(coalesce(sum(CASE WHEN plant_site = 'PELIN' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_PELIN,
       CAST(coalesce(sum(CASE WHEN plant_site = 'TORVI' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_TORVI,
       CAST(coalesce(sum(CASE WHEN plant_site = 'ASHEN' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_ASHEN,
       CAST(coalesce(sum(CASE WHEN plant_site = 'BRISK' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_BRISK,
       CAST(coalesce(sum(CASE WHEN plant_site = 'CALDO' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_CALDO,
       CAST(coalesce(sum(CASE WHEN plant_site = 'DUNMO' THEN required_qty END), 0) AS DECIMAL(38,6)) AS req_DUNMO
       FROM shortage GROUP BY pkid),
sm AS (SELECT s.pkid,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'VARDA' THEN s.qty END), 0) AS BIGINT) AS stock_VARDA,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'KELTO' THEN s.qty END), 0) AS BIGINT) AS stock_KELTO,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'MOSRA' THEN s.qty END), 0) AS BIGINT) AS stock_MOSRA,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'PELIN' THEN s.qty END), 0) AS BIGINT) AS stock_PELIN,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'TORVI' THEN s.qty END), 0) AS BIGINT) AS stock_TORVI,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'ASHEN' THEN s.qty END), 0) AS BIGINT) AS stock_ASHEN,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'BRISK' THEN s.qty END), 0) AS BIGINT) AS stock_BRISK,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'CALDO' THEN s.qty END), 0) AS BIGINT) AS stock_CALDO,
       CAST(coalesce(sum(CASE WHEN s.plant_site = 'DUNMO' THEN s.qty END), 0) AS BIGINT) AS stock_DUNMO,
       CAST(coalesce(sum(s.qty), 0) AS BIGINT) AS total_stock
       FROM snap s WHERE s.pkid IN (SELECT pkid FROM shortage) GROUP BY s.pkid),
subs AS (
  SELECT sub_id, upper(regexp_replace(child_pkid, ws.pat, '', 'g')) AS pkid,
         upper(regexp_replace(substitute_pkid, ws.pat, '', 'g')) AS sp, description
  FROM substitute_master, ws),
sub_stock AS (
  SELECT pkid AS sp, string_agg(plant_site || ': ' || CAST(qty AS VARCHAR), ', ' ORDER BY plant_site) AS txt
  FROM snap GROUP BY pkid),
avail AS (
  SELECT s.pkid, string_agg(s.sp, ', ' ORDER BY s.sub_id) AS substitutes,
         coalesce(string_agg(s.description, ', ' ORDER BY s.sub_id), '') AS substitute_descriptions,
         string_agg(coalesce(t.txt, '재고 없음'), ' | ' ORDER BY s.sub_id) AS substitute_stock
  FROM subs s LEFT JOIN sub_stock t USING (sp) GROUP BY s.pkid)
SELECT t.is_urgent, t.pkid, t.shortage_sites, t.total_required, CAST(coalesce(sm.total_stock, 0) AS BIGINT) AS total_stock,
       t.total_shortage, dm.req_VARDA, dm.req_KELTO, dm.req_MOSRA, dm.req_PELIN, dm.req_TORVI, dm.req_ASHEN, dm.req_BRISK, dm.req_CALDO, dm.req_DUNMO,
       CAST(coalesce(sm.stock_VARDA, 0) AS BIGINT) AS stock_VARDA, CAST(coalesce(sm.stock_KELTO, 0) AS BIGINT) AS stock_KELTO, CAST(coalesce(sm.stock_MOSRA, 0) AS BIGINT) AS stock_MOSRA, CAST(coalesce(sm.stock_PELIN, 0) AS BIGINT) AS stock_PELIN, CAST(coalesce(sm.stock_TORVI, 0) AS BIGINT) AS stock_TORVI, CAST(coalesce(sm.stock_ASHEN, 0) AS BIGINT) AS stock_ASHEN, CAST(coalesce(sm.stock_BRISK, 0) AS BIGINT) AS stock_BRISK, CAST(coalesce(sm.stock_CALDO, 0) AS BIGINT) AS stock_CALDO, CAST(coalesce(sm.stock_DUNMO, 0) AS BIGINT) AS stock_DUNMO,
       a.substitutes, a.substitute_descriptions, a.substitute_stock
FROM totals t JOIN dm USING (pkid) LEFT JOIN sm USING (pkid) LEFT JOIN avail a USING (pkid)
WHERE t.total_shortage > 0
