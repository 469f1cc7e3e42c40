-- Order extract lines with canonical upper-case column names.
SELECT file_name AS FILE_NAME, line_no AS LINE_NO, order_key AS ORDER_KEY, pn AS PN, order_qty AS ORDER_QTY,
       delivered_qty AS DELIVERED_QTY, order_date AS ORDER_DATE, urgent_flag AS URGENT_FLAG
FROM order_upload
