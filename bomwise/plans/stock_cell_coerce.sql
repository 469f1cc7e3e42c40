-- Every site cell of the stock sheets read as a whole quantity.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
c AS (SELECT file_name, line_no,
             unnest(['VARDA', 'KELTO', 'MOSRA', 'PELIN', 'TORVI', 'ASHEN', 'BRISK', 'CALDO', 'DUNMO', 'EMBRA', 'TMP01'])
               AS site,
             unnest([VARDA, KELTO, MOSRA, PELIN, TORVI, ASHEN, BRISK, CALDO, DUNMO, EMBRA, TMP01]) AS cell
      FROM stock_sheet),
q AS (SELECT file_name, line_no, site,
             CASE WHEN regexp_full_match(regexp_replace(cell, ws.pat, '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(cell, ws.pat, '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS qty
      FROM c, ws)
SELECT file_name, line_no, site, qty, qty < 0 AS negative FROM q
