-- Rejected lines of the extract of 2024-12-17 with the first rule each fails.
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
last_ok AS (SELECT order_key, max(line_no) AS keep FROM checked WHERE reason IS NULL GROUP BY 1)
SELECT c.file_name, c.line_no, c.order_key,
       coalesce(c.reason, CASE WHEN c.line_no <> l.keep THEN 'repeated key' END) AS reason
FROM checked c LEFT JOIN last_ok l USING (order_key)
WHERE coalesce(c.reason, CASE WHEN c.line_no <> l.keep THEN 'repeated key' END) IS NOT NULL
