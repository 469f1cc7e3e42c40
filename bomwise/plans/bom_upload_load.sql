-- New BOM lines accepted from the BOM file of 2024-12-17.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
lines AS (
  SELECT u.file_name, u.line_no, upper(regexp_replace(u.parent_pn, ws.pat, '', 'g')) AS parent_pn,
         upper(regexp_replace(u.child_pkid, ws.pat, '', 'g')) AS child_pkid,
         regexp_replace(u.bom_qty, ws.pat, '', 'g') AS q
  FROM bom_upload u, ws),
body AS (
  SELECT *, CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(TRY_CAST(q AS DOUBLE) AS DECIMAL(18,6)) END AS qty
  FROM lines WHERE parent_pn IS DISTINCT FROM 'PARENT_PN'),
products AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM product_master, ws),
stored AS (
  SELECT DISTINCT upper(regexp_replace(parent_pn, ws.pat, '', 'g')) AS p, upper(regexp_replace(child_pkid, ws.pat, '', 'g')) AS c
  FROM bom_master, ws),
checked AS (
  SELECT b.*, CASE
      WHEN coalesce(parent_pn, '') = '' OR coalesce(child_pkid, '') = '' OR coalesce(q, '') = '' THEN 'missing value'
      WHEN qty IS NULL OR qty <= 0 THEN 'bad quantity'
      WHEN parent_pn NOT IN (SELECT pn FROM products WHERE pn IS NOT NULL) THEN 'unknown parent'
      WHEN (parent_pn, child_pkid) IN (SELECT (p, c) FROM stored) THEN 'already stored' END AS reason
  FROM body b),
firsts AS (SELECT parent_pn, child_pkid, min((file_name, line_no)) AS first FROM checked WHERE reason IS NULL GROUP BY 1, 2)
SELECT c.parent_pn, c.child_pkid, c.qty AS bom_qty, DATE '2024-12-17' AS created_at
FROM checked c JOIN firsts f USING (parent_pn, child_pkid)
WHERE c.reason IS NULL AND (c.file_name, c.line_no) = f.first
