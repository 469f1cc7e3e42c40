-- New products accepted from the product file of 2024-12-17.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
lines AS (
  SELECT u.file_name, u.line_no, upper(regexp_replace(u.pn, ws.pat, '', 'g')) AS pn,
         upper(regexp_replace(u.part_name, ws.pat, '', 'g')) AS part_name,
         upper(regexp_replace(u.customer, ws.pat, '', 'g')) AS customer,
         upper(regexp_replace(u.plant_site, ws.pat, '', 'g')) AS plant_site,
         CASE WHEN coalesce(regexp_replace(u.car_type, ws.pat, '', 'g'), '') = '' THEN NULL ELSE u.car_type END AS car_type
  FROM product_upload u, ws),
sites AS (SELECT DISTINCT upper(regexp_replace(site_code, ws.pat, '', 'g')) AS s FROM plant_site, ws),
stored AS (SELECT DISTINCT upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM product_master, ws),
checked AS (
  SELECT l.*, CASE
      WHEN coalesce(pn, '') = '' OR coalesce(part_name, '') = '' OR coalesce(customer, '') = '' OR coalesce(plant_site, '') = ''
        THEN 'missing value'
      WHEN plant_site NOT IN (SELECT s FROM sites WHERE s IS NOT NULL) THEN 'unknown site'
      WHEN pn = 'PN' THEN 'header row'
      WHEN pn IN (SELECT pn FROM stored WHERE pn IS NOT NULL) THEN 'already stored' END AS reason
  FROM lines l),
firsts AS (SELECT pn, min((file_name, line_no)) AS first FROM checked WHERE reason IS NULL GROUP BY 1)
SELECT c.pn, c.part_name, c.car_type, c.customer, c.plant_site, DATE '2024-12-17' AS reg_date
FROM checked c JOIN firsts f ON c.pn = f.pn AND (c.file_name, c.line_no) = f.first
WHERE c.reason IS NULL
