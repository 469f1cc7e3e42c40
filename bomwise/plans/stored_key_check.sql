-- Product file lines whose product number is already stored.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT file_name, line_no, pn FROM product_upload, ws
WHERE upper(regexp_replace(pn, ws.pat, '', 'g')) IN (SELECT upper(regexp_replace(pn, ws.pat, '', 'g')) FROM product_master, ws)
