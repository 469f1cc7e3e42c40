-- Purchase orders classified by arrival date as of 2024-12-17 with a three-day window.
SELECT po_id, pkid, status, eta,
       CASE WHEN status IN ('Arrived', 'Obsoleted') THEN 'done'
            WHEN eta IS NULL THEN 'normal'
            WHEN eta < DATE '2024-12-17' THEN 'delayed'
            WHEN eta - DATE '2024-12-17' <= 3 THEN 'imminent'
            ELSE 'normal' END AS alert
FROM purchase_order
