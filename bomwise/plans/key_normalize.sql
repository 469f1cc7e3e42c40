-- Order and product keys of extract lines, trimmed and upper-cased.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT file_name, line_no, upper(regexp_replace(order_key, ws.pat, '', 'g')) AS order_key, upper(regexp_replace(pn, ws.pat, '', 'g')) AS pn FROM order_upload, ws
