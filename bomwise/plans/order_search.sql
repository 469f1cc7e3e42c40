-- The newest 1,000 orders whose pn contains P00-0000 with status OPEN or URGENT.
SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_key) AS BIGINT) AS rank, *
FROM (SELECT * FROM as_order WHERE pn LIKE '%P00-0000%' AND order_status IN ('OPEN', 'URGENT')
      ORDER BY order_date DESC, order_key LIMIT 1000)
