-- Finished stock per normalised pn: by location and in total.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
s AS (SELECT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn, location, sum(qty) AS qty FROM as_inventory_master, ws GROUP BY 1, 2)
SELECT pn, map_from_entries(list((location, CAST(qty AS BIGINT)) ORDER BY location)) AS by_location,
       CAST(sum(qty) AS BIGINT) AS as_total
FROM s GROUP BY pn
