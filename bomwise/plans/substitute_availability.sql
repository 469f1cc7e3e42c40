-- Substitutes of each component in id order, their descriptions and their stock by site.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
snap AS (
  SELECT upper(regexp_replace(i.pkid, ws.pat, '', 'g')) AS pkid, upper(regexp_replace(i.plant_site, ws.pat, '', 'g')) AS plant_site,
         sum(i.pkid_qty) AS qty
  FROM inventory_master i, ws WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inventory_master) GROUP BY 1, 2),
subs AS (
  SELECT sub_id, upper(regexp_replace(child_pkid, ws.pat, '', 'g')) AS pkid,
         upper(regexp_replace(substitute_pkid, ws.pat, '', 'g')) AS sp, description
  FROM substitute_master, ws),
sub_stock AS (
  SELECT pkid AS sp, string_agg(plant_site || ': ' || CAST(qty AS VARCHAR), ', ' ORDER BY plant_site) AS txt
  FROM snap GROUP BY pkid),
avail AS (
  SELECT s.pkid, string_agg(s.sp, ', ' ORDER BY s.sub_id) AS substitutes,
         coalesce(string_agg(s.description, ', ' ORDER BY s.sub_id), '') AS substitute_descriptions,
         string_agg(coalesce(t.txt, '재고 없음'), ' | ' ORDER BY s.sub_id) AS substitute_stock
  FROM subs s LEFT JOIN sub_stock t USING (sp) GROUP BY s.pkid)
SELECT pkid, substitutes, substitute_descriptions, substitute_stock FROM avail
