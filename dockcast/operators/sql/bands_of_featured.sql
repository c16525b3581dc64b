-- Expects the relation featured, with the columns of the forecast table.
SELECT week, count(*) AS n_warehouses,
       coalesce(list(warehouse ORDER BY warehouse) FILTER (utilization > 1.0), []) AS over_capacity,
       coalesce(list(warehouse ORDER BY warehouse) FILTER (utilization > 0.9 AND utilization <= 1.0), [])
           AS near_capacity,
       coalesce(list(warehouse ORDER BY warehouse) FILTER (utilization < 0.7), []) AS underutilised
FROM featured
GROUP BY week
