SELECT week, warehouse, utilization, status
FROM $forecast_features
