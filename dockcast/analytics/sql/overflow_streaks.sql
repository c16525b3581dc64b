WITH starts AS (
    SELECT *, lag(week) OVER (PARTITION BY warehouse ORDER BY week) IS DISTINCT FROM week::BIGINT - 1 AS is_start
    FROM $over_capacity_warehouses
)
SELECT warehouse, first_week, max(week) AS last_week, count(*)::INT AS n_weeks,
       sum(excess_units)::BIGINT AS excess_units,
       first(week ORDER BY utilization DESC, week) AS peak_week, max(utilization) AS peak_utilization
FROM (SELECT *, max(if(is_start, week, NULL)) OVER (PARTITION BY warehouse ORDER BY week) AS first_week FROM starts)
GROUP BY warehouse, first_week
