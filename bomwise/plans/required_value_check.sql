-- BOM upload lines with NULL or blank required cells, and which ones.
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
m AS (SELECT file_name, line_no,
             concat_ws(', ', CASE WHEN coalesce(regexp_replace(parent_pn, ws.pat, '', 'g'), '') = '' THEN 'parent_pn' END,
                             CASE WHEN coalesce(regexp_replace(child_pkid, ws.pat, '', 'g'), '') = '' THEN 'child_pkid' END,
                             CASE WHEN coalesce(regexp_replace(bom_qty, ws.pat, '', 'g'), '') = '' THEN 'bom_qty' END) AS missing
      FROM bom_upload, ws)
SELECT file_name, line_no, missing FROM m WHERE missing <> ''
