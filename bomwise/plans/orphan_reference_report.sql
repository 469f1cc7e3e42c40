-- References to products that do not exist, per table, with row counts.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
p AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM product_master, ws),
r AS (SELECT 'as_order' AS table_name, upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM as_order, ws
      UNION ALL SELECT 'bom_master', upper(regexp_replace(parent_pn, ws.pat, '', 'g')) FROM bom_master, ws
      UNION ALL SELECT 'as_inventory_master', upper(regexp_replace(pn, ws.pat, '', 'g')) FROM as_inventory_master, ws)
SELECT table_name, pn, CAST(count(*) AS BIGINT) AS rows FROM r
WHERE pn NOT IN (SELECT pn FROM p WHERE pn IS NOT NULL) GROUP BY 1, 2
