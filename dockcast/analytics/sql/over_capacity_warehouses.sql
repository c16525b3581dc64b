SELECT week, warehouse, forecast, capacity, forecast - capacity AS excess_units, utilization, status
FROM $current_loads
WHERE utilization > 1.0
