-- All rejected upload lines of 2024-12-17 with their reasons.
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
blines AS (
  SELECT u.file_name, u.line_no, upper(regexp_replace(u.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(u.child_pkid, ws.pat, '', 'g')) AS child_pkid,
         regexp_replace(u.bom_qty, ws.pat, '', 'g') AS q
  FROM bom_upload u, ws),
bbody AS (
  SELECT *, CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(TRY_CAST(q AS DOUBLE) AS DECIMAL(18,6)) END AS qty
  FROM blines WHERE parent_pn IS DISTINCT FROM 'PARENT_PN'),
bproducts AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM product_master, ws),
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
bfirsts AS (SELECT parent_pn, child_pkid, min((file_name, line_no)) AS first FROM bchecked WHERE reason IS NULL GROUP BY 1, 2)
SELECT 'order_upload' AS table_name, c.file_name, c.line_no,
       coalesce(c.reason, CASE WHEN c.line_no <> l.keep THEN 'repeated key' END) AS reason
FROM checked c LEFT JOIN last_ok l USING (order_key)
WHERE coalesce(c.reason, CASE WHEN c.line_no <> l.keep THEN 'repeated key' END) IS NOT NULL
UNION ALL
SELECT 'product_upload', c.file_name, c.line_no, coalesce(c.reason, 'repeated key')
FROM pchecked c LEFT JOIN pfirsts f ON c.pn = f.pn
WHERE c.reason IS NOT NULL OR (c.file_name, c.line_no) <> f.first
UNION ALL
SELECT 'bom_upload', c.file_name, c.line_no, coalesce(c.reason, 'repeated key')
FROM bchecked c LEFT JOIN bfirsts f USING (parent_pn, child_pkid)
WHERE c.reason IS NOT NULL OR (c.file_name, c.line_no) <> f.first
