-- Expects the relation volumes (week, warehouse, forecast).
SELECT week, warehouse, forecast, capacity, prev_forecast,
       (forecast - prev_forecast)::DOUBLE / nullif(prev_forecast, 0) AS change_pct,
       forecast::DOUBLE / nullif(capacity, 0) AS utilization,
       CASE WHEN utilization > 1.1 THEN 'critical_overflow'
            WHEN utilization > 1.0 THEN 'overflow'
            WHEN utilization > 0.9 THEN 'high'
            ELSE 'normal' END AS status
FROM (SELECT *, lag(forecast) OVER (PARTITION BY warehouse ORDER BY week) AS prev_forecast FROM volumes)
JOIN capacities USING (warehouse)
WHERE capacity >= 0
