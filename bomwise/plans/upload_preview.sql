-- The first ten lines of each upload file with the file's line count.
WITH u AS (SELECT 'order_upload' AS table_name, file_name, line_no FROM order_upload
           UNION ALL SELECT 'product_upload', file_name, line_no FROM product_upload
           UNION ALL SELECT 'bom_upload', file_name, line_no FROM bom_upload
           UNION ALL SELECT 'stock_sheet', file_name, line_no FROM stock_sheet)
SELECT table_name, file_name, line_no, CAST(count(*) OVER (PARTITION BY table_name, file_name) AS BIGINT) AS total_lines
FROM u QUALIFY row_number() OVER (PARTITION BY table_name, file_name ORDER BY line_no) <= 10
