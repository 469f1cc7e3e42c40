-- Active stored orders missing from the extract of 2024-12-17.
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
cancelled AS (
  SELECT o.* FROM as_order o
  WHERE (SELECT yes FROM anyvalid) AND o.order_status IN ('OPEN', 'URGENT')
    AND o.order_key NOT IN (SELECT order_key FROM protected WHERE order_key IS NOT NULL)
    AND o.order_key NOT IN (SELECT order_key FROM valid)),
updated AS (
  SELECT o.order_key, o.order_status AS old_status,
         CASE WHEN v.delivered_qty >= v.order_qty THEN 'CLOSED' ELSE o.order_status END AS order_status,
         v.delivered_qty, CASE WHEN v.delivered_qty >= v.order_qty THEN DATE '2024-12-17' END AS completion_date
  FROM as_order o JOIN valid v USING (order_key) WHERE (SELECT yes FROM anyvalid)),
inserted AS (
  SELECT v.order_key, v.pn, v.order_qty, v.delivered_qty, v.order_date, nullif(v.urgent_flag, '') AS urgent_flag,
         CASE WHEN v.urgent_flag = 'Y' THEN 'URGENT' ELSE 'OPEN' END AS order_status, CAST(NULL AS DATE) AS completion_date
  FROM valid v WHERE v.order_key NOT IN (SELECT order_key FROM as_order))
SELECT order_key, pn, order_status AS old_status, 'CANCELLED' AS order_status, DATE '2024-12-17' AS completion_date
FROM cancelled
