-- Products whose number, name, customer or site contains MOUNT.
SELECT * FROM product_master
WHERE pn LIKE '%MOUNT%' OR part_name LIKE '%MOUNT%' OR customer LIKE '%MOUNT%' OR plant_site LIKE '%MOUNT%'
