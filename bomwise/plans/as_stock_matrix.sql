-- After-sales stock per pn (as stored) and location, with the table's last update.
SELECT pn,
       CAST(sum(CASE WHEN location = '114(A/S창고)' THEN qty ELSE 0 END) AS BIGINT) AS as_114,
       CAST(sum(CASE WHEN location = '114C(천안 A/S창고)' THEN qty ELSE 0 END) AS BIGINT) AS as_114c,
       CAST(sum(CASE WHEN location = '114R(부산 A/S창고)' THEN qty ELSE 0 END) AS BIGINT) AS as_114r,
       CAST(sum(CASE WHEN location = '111H(HMC창고)' THEN qty ELSE 0 END) AS BIGINT) AS as_111h,
       CAST(sum(CASE WHEN location = '운송중(927SF)' THEN qty ELSE 0 END) AS BIGINT) AS as_927sf,
       CAST(sum(CASE WHEN location = '운송중(111S)' THEN qty ELSE 0 END) AS BIGINT) AS as_111s,
       CAST(sum(CASE WHEN location = '운송중(DEY)' THEN qty ELSE 0 END) AS BIGINT) AS as_dey,
       (SELECT max(snapshot_date) FROM as_inventory_master) AS last_update
FROM as_inventory_master GROUP BY pn
