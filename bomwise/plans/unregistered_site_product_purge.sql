-- Products of unregistered sites: deleted, or refused when they still have orders.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
codes AS (SELECT DISTINCT upper(regexp_replace(site_code, ws.pat, '', 'g')) AS c FROM plant_site, ws WHERE site_code IS NOT NULL),
ordered AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS p FROM as_order, ws)
SELECT pn, plant_site, CASE WHEN upper(regexp_replace(pn, ws.pat, '', 'g')) IN (SELECT p FROM ordered WHERE p IS NOT NULL) THEN 'refused'
                            ELSE 'deleted' END AS outcome
FROM product_master, ws
WHERE upper(regexp_replace(plant_site, ws.pat, '', 'g')) IS NULL OR upper(regexp_replace(plant_site, ws.pat, '', 'g')) NOT IN (SELECT c FROM codes)
