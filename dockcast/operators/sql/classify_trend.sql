SELECT week, warehouse, change_pct,
       CASE WHEN change_pct > 0.2 THEN 'increase'
            WHEN change_pct < -0.2 THEN 'decrease'
            WHEN change_pct IS NOT NULL THEN 'stable' END AS trend
FROM $change_pct
