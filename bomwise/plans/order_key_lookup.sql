-- Stored orders whose keys appear in the extract of 2024-12-18.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat)
SELECT o.* FROM as_order o
WHERE o.order_key IN (SELECT upper(regexp_replace(order_key, ws.pat, '', 'g')) FROM order_upload, ws
                      WHERE file_name = 'as_order_extract_20241218.csv'
                        AND coalesce(regexp_replace(order_key, ws.pat, '', 'g'), '') <> '')
