-- The four latest snapshots side by side after upserting every stock sheet.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
lines AS (SELECT s.*, upper(regexp_replace(s.pkid, ws.pat, '', 'g')) AS npkid FROM stock_sheet s, ws),
cells AS (
  SELECT file_name, line_no, snapshot_date, npkid,
         unnest(['VARDA', 'KELTO', 'MOSRA', 'PELIN', 'TORVI', 'ASHEN', 'BRISK', 'CALDO', 'DUNMO', 'EMBRA']) AS plant_site,
         unnest([VARDA, KELTO, MOSRA, PELIN, TORVI, ASHEN, BRISK, CALDO, DUNMO, EMBRA]) AS cell
  FROM lines WHERE npkid IS DISTINCT FROM 'PKID' AND coalesce(npkid, '') <> ''),
parsed AS (
  SELECT c.*, CASE WHEN regexp_full_match(regexp_replace(cell, ws.pat, '', 'g'),
                                          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(cell, ws.pat, '', 'g') AS DOUBLE)) AS BIGINT), 0)
                   ELSE 0 END AS qty
  FROM cells c, ws),
good AS (SELECT * FROM parsed WHERE qty >= 0),
rows AS (
  SELECT npkid AS pkid, plant_site, snapshot_date, arg_max(qty, (file_name, line_no)) AS pkid_qty
  FROM good GROUP BY 1, 2, 3),
upserted AS (
  SELECT pkid, plant_site, snapshot_date, pkid_qty FROM inventory_master i
  WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.pkid = i.pkid AND r.plant_site = i.plant_site
                                          AND r.snapshot_date = i.snapshot_date)
  UNION ALL
  SELECT pkid, plant_site, snapshot_date, CAST(pkid_qty AS BIGINT) FROM rows)
SELECT pkid, plant_site,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-30' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241230,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-23' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241223,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-16' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241216,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-09' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241209
FROM upserted WHERE snapshot_date IN (DATE '2024-12-30', DATE '2024-12-23', DATE '2024-12-16', DATE '2024-12-09')
GROUP BY pkid, plant_site
