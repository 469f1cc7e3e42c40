-- Next numbers of 2024-12-17 for purchase orders without one, after the day's highest.
WITH n0 AS (
  SELECT coalesce(max(TRY_CAST(split_part(po_number, '-', -1) AS BIGINT)), 0) AS n
  FROM purchase_order WHERE starts_with(po_number, 'PO-20241217-'))
SELECT po_id, 'PO-20241217-' || printf('%03d', n0.n + row_number() OVER (ORDER BY po_id)) AS po_number
FROM purchase_order, n0 WHERE po_number IS NULL
