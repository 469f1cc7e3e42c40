-- After-sales stock allocated to open orders, oldest first; net quantity left to build.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
scope AS (
  SELECT o.order_key, upper(regexp_replace(o.pn, ws.pat, '', 'g')) AS pn, o.order_qty, o.delivered_qty,
         o.order_date, o.order_status, o.urgent_flag
  FROM as_order o, ws WHERE upper(o.order_status) IN ('OPEN', 'URGENT')),
prod AS (
  SELECT upper(regexp_replace(p.pn, ws.pat, '', 'g')) AS pn, upper(regexp_replace(p.plant_site, ws.pat, '', 'g')) AS plant_site,
         p.customer, p.part_name, p.car_type
  FROM product_master p, ws),
stock AS (
  SELECT upper(regexp_replace(a.pn, ws.pat, '', 'g')) AS pn, CAST(sum(a.qty) AS BIGINT) AS as_total
  FROM as_inventory_master a, ws GROUP BY 1),
demand AS (
  SELECT s.*, p.customer, p.plant_site, p.part_name, p.car_type,
         CAST(greatest(s.order_qty - s.delivered_qty, 0) AS BIGINT) AS remaining_qty,
         CAST(coalesce(st.as_total, 0) AS BIGINT) AS as_total
  FROM scope s JOIN prod p USING (pn) LEFT JOIN stock st USING (pn)),
ranked AS (
  SELECT *, coalesce(sum(remaining_qty) OVER (
           PARTITION BY pn ORDER BY order_date, CASE urgent_flag WHEN 'Y' THEN 0 WHEN 'N' THEN 1 ELSE 2 END, order_key,
                        plant_site, customer, part_name, car_type
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM demand),
alloc AS (
  SELECT *, CAST(CASE WHEN as_total <= 0 THEN 0 ELSE least(remaining_qty, greatest(0, as_total - earlier)) END AS BIGINT)
            AS deducted_qty
  FROM ranked)
SELECT order_key, pn, order_status, coalesce(urgent_flag, 'N') AS urgent_flag, customer, plant_site, remaining_qty,
       as_total, deducted_qty, CAST(remaining_qty - deducted_qty AS BIGINT) AS net_qty
FROM alloc
