-- Substitute rows whose component or substitute number contains M00-00000.
SELECT * FROM substitute_master WHERE child_pkid LIKE '%M00-00000%' OR substitute_pkid LIKE '%M00-00000%'
