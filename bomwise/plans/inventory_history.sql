-- Stock per (pkid, site) on the four latest snapshot dates, newest first.
WITH d AS (SELECT DISTINCT snapshot_date FROM inventory_master ORDER BY 1 DESC LIMIT 4)
SELECT pkid, plant_site,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-16' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241216,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-09' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241209,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-12-02' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241202,
       CAST(sum(CASE WHEN snapshot_date = DATE '2024-11-25' THEN pkid_qty ELSE 0 END) AS BIGINT) AS qty_20241125
FROM inventory_master WHERE snapshot_date IN (SELECT snapshot_date FROM d)
GROUP BY 1, 2
