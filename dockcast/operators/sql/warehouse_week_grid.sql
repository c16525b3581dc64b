SELECT warehouse, tier, week, week - 52 AS week_offset, forecast
FROM (SELECT *, unnest(range(43, 53))::INT AS week FROM warehouses)
LEFT JOIN $current_forecasts USING (warehouse, week)
