-- Substitute rows equal to a row with a smaller id (NULL taken as '').
WITH ws AS (SELECT '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$' AS pat),
k AS (SELECT sub_id, upper(regexp_replace(child_pkid, ws.pat, '', 'g')) AS c, upper(regexp_replace(substitute_pkid, ws.pat, '', 'g')) AS s, coalesce(description, '') AS d,
             coalesce(child_pkid_name, '') AS cn, coalesce(substitute_pkid_name, '') AS sn
      FROM substitute_master, ws)
SELECT sub_id, min(sub_id) OVER (PARTITION BY c, s, d, cn, sn) AS first_sub_id FROM k
QUALIFY sub_id > first_sub_id
