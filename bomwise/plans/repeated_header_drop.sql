-- Header lines repeated inside the upload files.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT 'order_upload' AS table_name, file_name, line_no FROM order_upload, ws WHERE upper(regexp_replace(order_key, ws.pat, '', 'g')) = 'ORDER_KEY'
UNION ALL SELECT 'product_upload', file_name, line_no FROM product_upload, ws WHERE upper(regexp_replace(pn, ws.pat, '', 'g')) = 'PN'
UNION ALL SELECT 'bom_upload', file_name, line_no FROM bom_upload, ws WHERE upper(regexp_replace(parent_pn, ws.pat, '', 'g')) = 'PARENT_PN'
UNION ALL SELECT 'stock_sheet', file_name, line_no FROM stock_sheet, ws WHERE upper(regexp_replace(pkid, ws.pat, '', 'g')) = 'PKID'
