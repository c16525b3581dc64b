SELECT week, warehouse, forecast, capacity, utilization, 2 * forecast::BIGINT - prev_forecast AS projected,
       CASE WHEN utilization <= 0.9 THEN 'rising' WHEN projected > capacity THEN 'both' ELSE 'near' END AS reason
FROM $forecast_features
WHERE utilization <= 1.0 AND (utilization > 0.9 OR projected > capacity)
