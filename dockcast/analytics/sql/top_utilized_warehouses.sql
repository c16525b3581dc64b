SELECT week, row_number() OVER (PARTITION BY week ORDER BY utilization DESC, warehouse)::INT AS rank,
       warehouse, forecast, capacity, utilization, status
FROM $current_loads
QUALIFY rank <= 5
