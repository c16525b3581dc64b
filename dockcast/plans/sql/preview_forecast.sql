SELECT warehouse, week, utilization, status FROM $forecast_features ORDER BY warehouse, week LIMIT 10
