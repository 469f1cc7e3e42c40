-- Purchase orders in board order: stage, then ETA with NULL last, then po_id.
SELECT CAST(row_number() OVER (ORDER BY CASE status WHEN 'PO Issued' THEN 1 WHEN 'In-Transit' THEN 2
                                                    WHEN 'Arrived' THEN 3 WHEN 'Obsoleted' THEN 4 ELSE 5 END,
                                        eta ASC NULLS LAST, po_id) AS BIGINT) AS pos,
       po_id, po_number, pkid, supplier, order_date, order_qty, eta, status, remarks, updated_at
FROM purchase_order
