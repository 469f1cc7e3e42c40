-- Header lines stored as products or sites.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT 'product_master' AS table_name, pn AS key_value FROM product_master, ws WHERE upper(regexp_replace(pn, ws.pat, '', 'g')) = 'PN'
UNION ALL
SELECT 'plant_site', site_code FROM plant_site, ws WHERE upper(regexp_replace(site_code, ws.pat, '', 'g')) IN ('SITE_CODE', 'SITE CODE')
