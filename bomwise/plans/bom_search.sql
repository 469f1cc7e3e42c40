-- BOM lines of products whose number contains P00-00001.
SELECT * FROM bom_master WHERE parent_pn LIKE '%P00-00001%'
