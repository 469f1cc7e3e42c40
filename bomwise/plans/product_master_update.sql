-- Stored products with attributes overwritten from product-file lines of known keys.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
once AS (SELECT upper(regexp_replace(pn, ws.pat, '', 'g')) AS k FROM product_master, ws GROUP BY 1 HAVING count(*) = 1),
sites AS (SELECT DISTINCT upper(regexp_replace(site_code, ws.pat, '', 'g')) AS s FROM plant_site, ws WHERE site_code IS NOT NULL),
lines AS (
  SELECT file_name, line_no, upper(regexp_replace(pn, ws.pat, '', 'g')) AS k, upper(regexp_replace(part_name, ws.pat, '', 'g')) AS part_name, upper(regexp_replace(customer, ws.pat, '', 'g')) AS customer,
         upper(regexp_replace(plant_site, ws.pat, '', 'g')) AS plant_site,
         CASE WHEN coalesce(regexp_replace(car_type, ws.pat, '', 'g'), '') = '' THEN NULL ELSE regexp_replace(car_type, ws.pat, '', 'g') END AS car_type
  FROM product_upload, ws),
good AS (
  SELECT * FROM lines
  WHERE k IN (SELECT k FROM once) AND coalesce(part_name, '') <> '' AND coalesce(customer, '') <> ''
    AND coalesce(plant_site, '') <> '' AND plant_site IN (SELECT s FROM sites)),
last AS (SELECT k, arg_max((part_name, car_type, customer, plant_site), (file_name, line_no)) AS c FROM good GROUP BY k)
SELECT p.pn,
       CASE WHEN l.k IS NULL THEN p.part_name ELSE l.c[1] END AS part_name,
       CASE WHEN l.k IS NULL THEN p.car_type ELSE l.c[2] END AS car_type,
       CASE WHEN l.k IS NULL THEN p.customer ELSE l.c[3] END AS customer,
       CASE WHEN l.k IS NULL THEN p.plant_site ELSE l.c[4] END AS plant_site,
       p.reg_date
FROM product_master p, ws LEFT JOIN last l ON l.k = upper(regexp_replace(p.pn, ws.pat, '', 'g'))
