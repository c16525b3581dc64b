SELECT week, count(*) AS n_warehouses, sum(forecast)::BIGINT AS total_forecast,
       count(*) FILTER (utilization > 1.0) AS n_over,
       count(*) FILTER (utilization > 0.9 AND utilization <= 1.0) AS n_near,
       count(*) FILTER (utilization < 0.7) AS n_under
FROM $current_loads
GROUP BY week
