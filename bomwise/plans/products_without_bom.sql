-- Products that are no BOM's parent, keys compared normalised.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT pn, part_name, customer, plant_site FROM product_master, ws
WHERE upper(regexp_replace(pn, ws.pat, '', 'g')) NOT IN (SELECT upper(regexp_replace(parent_pn, ws.pat, '', 'g')) FROM bom_master, ws WHERE parent_pn IS NOT NULL)
