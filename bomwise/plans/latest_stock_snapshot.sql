-- Component stock on the single latest snapshot date, keys normalised and summed.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT upper(regexp_replace(pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(plant_site, ws.pat, '', 'g')) AS plant_site, max(snapshot_date) AS snapshot_date,
       CAST(sum(pkid_qty) AS BIGINT) AS pkid_qty
FROM inventory_master, ws WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_master)
GROUP BY 1, 2
