-- Every BOM upload quantity parsed to six places, and whether it is a positive number.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
q AS (SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(bom_qty, ws.pat, '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                      THEN TRY_CAST(regexp_replace(bom_qty, ws.pat, '', 'g') AS DECIMAL(18,6)) END AS qty
      FROM bom_upload, ws)
SELECT file_name, line_no, qty, coalesce(qty > 0, false) AS ok FROM q
