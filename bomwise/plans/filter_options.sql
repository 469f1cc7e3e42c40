-- Distinct customers as stored and normalised stock sites, with their sorted position.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
v AS (SELECT DISTINCT 'customer' AS kind, customer AS value FROM product_master WHERE customer IS NOT NULL
      UNION
      SELECT DISTINCT 'site', upper(regexp_replace(plant_site, ws.pat, '', 'g')) FROM inventory_master, ws WHERE plant_site IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "C") AS BIGINT) AS pos FROM v
