WITH l AS $current_loads, weekly AS (
    SELECT l.week, count(*) AS n_warehouses, sum(l.forecast)::BIGINT AS total_forecast,
           sum(l.capacity)::BIGINT AS total_capacity, total_forecast / total_capacity AS utilization,
           (sum(l.forecast) FILTER (p.week IS NOT NULL) - sum(p.forecast)) / nullif(sum(p.forecast), 0) AS change_pct
    FROM l LEFT JOIN l p ON p.warehouse = l.warehouse AND p.week = l.week::BIGINT - 1
    GROUP BY l.week
)
SELECT *, avg(total_forecast) OVER (ORDER BY week::BIGINT RANGE 9 PRECEDING) AS avg_10_weeks FROM weekly
