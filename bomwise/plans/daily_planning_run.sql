-- The day's cycle: reconcile the extract of 2024-12-17, add accepted products and BOM lines, upsert the
-- stock sheets, then the short components per site of the shortage analysis over the new tables.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
lines AS (
  SELECT u.file_name, u.line_no, upper(regexp_replace(u.order_key, ws.pat, '', 'g')) AS order_key,
         upper(regexp_replace(u.pn, ws.pat, '', 'g')) AS pn,
         regexp_replace(u.order_qty, ws.pat, '', 'g') AS oq, regexp_replace(u.delivered_qty, ws.pat, '', 'g') AS dq,
         regexp_replace(u.order_date, ws.pat, '', 'g') AS od
  FROM order_upload u, ws WHERE u.file_name = 'as_order_extract_20241217.csv'),
body AS (SELECT * FROM lines WHERE order_key IS DISTINCT FROM 'ORDER_KEY'),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(oq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(oq AS DECIMAL(38,10)) END AS oqn,
            CASE WHEN regexp_full_match(dq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(dq AS DECIMAL(38,10)) END AS dqn,
            CASE WHEN regexp_full_match(od, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(od AS DATE) END AS odd
  FROM body),
products AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM product_master, ws),
checked AS (
  SELECT p.*, CASE
      WHEN coalesce(order_key, '') = '' OR coalesce(pn, '') = '' OR coalesce(oq, '') = '' OR coalesce(dq, '') = ''
           OR coalesce(od, '') = '' THEN 'missing value'
      WHEN oqn IS NULL OR oqn <> floor(oqn) OR oqn <= 0 OR dqn IS NULL OR dqn <> floor(dqn) OR dqn < 0 THEN 'bad quantity'
      WHEN odd IS NULL THEN 'bad date'
      WHEN p.pn NOT IN (SELECT pn FROM products) THEN 'unknown pn' END AS reason
  FROM parsed p),
last_ok AS (SELECT order_key, max(line_no) AS keep FROM checked WHERE reason IS NULL GROUP BY 1),
judged AS (
  SELECT c.*, coalesce(c.reason, CASE WHEN c.line_no <> l.keep THEN 'repeated key' END) AS why
  FROM checked c LEFT JOIN last_ok l USING (order_key)),
valid AS (
  SELECT j.order_key, j.pn, CAST(j.oqn AS BIGINT) AS order_qty, CAST(j.dqn AS BIGINT) AS delivered_qty, j.odd AS order_date,
         u.urgent_flag
  FROM judged j JOIN order_upload u ON u.file_name = j.file_name AND u.line_no = j.line_no WHERE j.why IS NULL),
protected AS (SELECT DISTINCT order_key FROM judged WHERE why IS NULL OR why <> 'unknown pn'),
anyvalid AS (SELECT count(*) > 0 AS yes FROM valid),
orders2 AS (
SELECT o.order_key, o.pn, o.order_qty,
       CASE WHEN v.order_key IS NOT NULL AND (SELECT yes FROM anyvalid) THEN v.delivered_qty ELSE o.delivered_qty END
         AS delivered_qty,
       o.order_date, o.urgent_flag,
       CASE WHEN NOT (SELECT yes FROM anyvalid) THEN o.order_status
            WHEN v.order_key IS NOT NULL THEN CASE WHEN v.delivered_qty >= v.order_qty THEN 'CLOSED' ELSE o.order_status END
            WHEN o.order_status IN ('OPEN', 'URGENT') AND o.order_key NOT IN (SELECT order_key FROM protected WHERE order_key IS NOT NULL)
              THEN 'CANCELLED'
            ELSE o.order_status END AS order_status,
       CASE WHEN NOT (SELECT yes FROM anyvalid) THEN o.completion_date
            WHEN v.order_key IS NOT NULL THEN CASE WHEN v.delivered_qty >= v.order_qty THEN DATE '2024-12-17' END
            WHEN o.order_status IN ('OPEN', 'URGENT') AND o.order_key NOT IN (SELECT order_key FROM protected WHERE order_key IS NOT NULL)
              THEN DATE '2024-12-17'
            ELSE o.completion_date END AS completion_date
FROM as_order o LEFT JOIN valid v USING (order_key)
UNION ALL
SELECT v.order_key, v.pn, v.order_qty, v.delivered_qty, v.order_date, nullif(v.urgent_flag, ''),
       CASE WHEN v.urgent_flag = 'Y' THEN 'URGENT' ELSE 'OPEN' END, CAST(NULL AS DATE)
FROM valid v WHERE v.order_key NOT IN (SELECT order_key FROM as_order)),
plines AS (
  SELECT u.file_name, u.line_no, upper(regexp_replace(u.pn, ws.pat, '', 'g')) AS pn,
         upper(regexp_replace(u.part_name, ws.pat, '', 'g')) AS part_name,
         upper(regexp_replace(u.customer, ws.pat, '', 'g')) AS customer,
         upper(regexp_replace(u.plant_site, ws.pat, '', 'g')) AS plant_site,
         CASE WHEN coalesce(regexp_replace(u.car_type, ws.pat, '', 'g'), '') = '' THEN NULL ELSE u.car_type END AS car_type
  FROM product_upload u, ws),
sites AS (SELECT DISTINCT upper(regexp_replace(site_code, ws.pat, '', 'g')) AS s FROM plant_site, ws),
stored AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM product_master, ws),
pchecked AS (
  SELECT l.*, CASE
      WHEN coalesce(pn, '') = '' OR coalesce(part_name, '') = '' OR coalesce(customer, '') = '' OR coalesce(plant_site, '') = ''
        THEN 'missing value'
      WHEN plant_site NOT IN (SELECT s FROM sites WHERE s IS NOT NULL) THEN 'unknown site'
      WHEN pn = 'PN' THEN 'header row'
      WHEN pn IN (SELECT pn FROM stored WHERE pn IS NOT NULL) THEN 'already stored' END AS reason
  FROM plines l),
pfirsts AS (SELECT pn, min((file_name, line_no)) AS first FROM pchecked WHERE reason IS NULL GROUP BY 1),
products2 AS (
  SELECT pn, part_name, car_type, customer, plant_site, reg_date FROM product_master
  UNION ALL
SELECT c.pn, c.part_name, c.car_type, c.customer, c.plant_site, DATE '2024-12-17' AS reg_date
FROM pchecked c JOIN pfirsts f ON c.pn = f.pn AND (c.file_name, c.line_no) = f.first
WHERE c.reason IS NULL),
blines AS (
  SELECT u.file_name, u.line_no, upper(regexp_replace(u.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(u.child_pkid, ws.pat, '', 'g')) AS child_pkid,
         regexp_replace(u.bom_qty, ws.pat, '', 'g') AS q
  FROM bom_upload u, ws),
bbody AS (
  SELECT *, CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(TRY_CAST(q AS DOUBLE) AS DECIMAL(18,6)) END AS qty
  FROM blines WHERE parent_pn IS DISTINCT FROM 'PARENT_PN'),
bproducts AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM products2, ws),
bstored AS (
  SELECT DISTINCT upper(regexp_replace(parent_pn, ws.pat, '', 'g')) AS p, upper(regexp_replace(child_pkid, ws.pat, '', 'g')) AS c
  FROM bom_master, ws),
bchecked AS (
  SELECT b.*, CASE
      WHEN coalesce(parent_pn, '') = '' OR coalesce(child_pkid, '') = '' OR coalesce(q, '') = '' THEN 'missing value'
      WHEN qty IS NULL OR qty <= 0 THEN 'bad quantity'
      WHEN parent_pn NOT IN (SELECT pn FROM bproducts WHERE pn IS NOT NULL) THEN 'unknown parent'
      WHEN (parent_pn, child_pkid) IN (SELECT (p, c) FROM bstored) THEN 'already stored' END AS reason
  FROM bbody b),
bfirsts AS (SELECT parent_pn, child_pkid, min((file_name, line_no)) AS first FROM bchecked WHERE reason IS NULL GROUP BY 1, 2),
bom2 AS (
  SELECT parent_pn, child_pkid, bom_qty, created_at FROM bom_master
  UNION ALL
SELECT c.parent_pn, c.child_pkid, CAST(c.qty AS DOUBLE) AS bom_qty, DATE '2024-12-17' AS created_at
FROM bchecked c JOIN bfirsts f USING (parent_pn, child_pkid)
WHERE c.reason IS NULL AND (c.file_name, c.line_no) = f.first),
slines AS (SELECT s.*, upper(regexp_replace(s.pkid, ws.pat, '', 'g')) AS npkid FROM stock_sheet s, ws),
scells AS (
  SELECT file_name, line_no, snapshot_date, npkid,
         unnest(['VARDA', 'KELTO', 'MOSRA', 'PELIN', 'TORVI', 'ASHEN', 'BRISK', 'CALDO', 'DUNMO', 'EMBRA']) AS plant_site,
         unnest([VARDA, KELTO, MOSRA, PELIN, TORVI, ASHEN, BRISK, CALDO, DUNMO, EMBRA]) AS cell
  FROM slines WHERE npkid IS DISTINCT FROM 'PKID' AND coalesce(npkid, '') <> ''),
sparsed AS (
  SELECT c.*, CASE WHEN regexp_full_match(regexp_replace(cell, ws.pat, '', 'g'),
                                          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(cell, ws.pat, '', 'g') AS DOUBLE)) AS BIGINT), 0)
                   ELSE 0 END AS qty
  FROM scells c, ws),
sgood AS (SELECT * FROM sparsed WHERE qty >= 0),
srows AS (
  SELECT npkid AS pkid, plant_site, snapshot_date, arg_max(qty, (file_name, line_no)) AS pkid_qty
  FROM sgood GROUP BY 1, 2, 3),
inv2 AS (
SELECT pkid, plant_site, snapshot_date, pkid_qty FROM inventory_master i
WHERE NOT EXISTS (SELECT 1 FROM srows r WHERE r.pkid = i.pkid AND r.plant_site = i.plant_site
                                        AND r.snapshot_date = i.snapshot_date)
UNION ALL
SELECT pkid, plant_site, snapshot_date, CAST(pkid_qty AS BIGINT) FROM srows),
scope AS (
  SELECT o.order_key, upper(regexp_replace(o.pn, ws.pat, '', 'g')) AS pn, o.order_qty, o.delivered_qty,
         o.order_date, o.urgent_flag
  FROM orders2 o, ws WHERE upper(o.order_status) IN ('OPEN', 'URGENT')),
prod AS (
  SELECT upper(regexp_replace(p.pn, ws.pat, '', 'g')) AS pn, upper(regexp_replace(p.plant_site, ws.pat, '', 'g')) AS plant_site,
         p.customer, p.part_name, p.car_type
  FROM products2 p, ws),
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
  FROM bom2 b, ws),
exploded AS (
  SELECT b.child_pkid AS pkid, a.plant_site, a.flag, CAST(a.net AS DECIMAL(38,0)) * b.bom_qty AS required
  FROM alloc a JOIN bom b ON a.pn = b.parent_pn WHERE a.net > 0),
need AS (
  SELECT pkid, plant_site, CAST(sum(required) AS DECIMAL(38,6)) AS required_qty FROM exploded GROUP BY 1, 2),
urgent AS (SELECT pkid, bool_or(flag = 'Y') AS is_urgent FROM exploded GROUP BY 1),
snap AS (
  SELECT upper(regexp_replace(i.pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(i.plant_site, ws.pat, '', 'g')) AS plant_site,
         sum(i.pkid_qty) AS qty
  FROM inv2 i, ws WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inv2) GROUP BY 1, 2)
SELECT * FROM (
SELECT n.pkid, n.plant_site, n.required_qty, CAST(coalesce(s.qty, 0) AS BIGINT) AS stock_qty,
       CAST(greatest(n.required_qty - coalesce(s.qty, 0), 0) AS DECIMAL(38,6)) AS shortage_qty,
       n.required_qty - coalesce(s.qty, 0) > 0 AS is_short, u.is_urgent
FROM need n LEFT JOIN snap s USING (pkid, plant_site) JOIN urgent u USING (pkid)
) WHERE is_short
