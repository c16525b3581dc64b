SELECT week, warehouse, forecast, capacity
FROM $current_forecasts JOIN capacities USING (warehouse)
WHERE capacity >= 0
