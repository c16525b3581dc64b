WITH adjusted AS (
    SELECT scenario, week, l.warehouse, forecast, capacity,
           list_reduce(
               list_concat([forecast::DOUBLE], list(factor ORDER BY rule_id)),
               lambda units, f: trunc(least(units * f, 2147483647))
           )::BIGINT AS units
    FROM $current_loads l JOIN scenario_rules r ON r.warehouse = l.warehouse AND week = 52 + week_offset::BIGINT
    WHERE scenario IS NOT NULL AND isfinite(factor) AND factor >= 0
    GROUP BY scenario, week, l.warehouse, forecast, capacity
)
SELECT scenario, week, count(*) AS n_warehouses, sum(forecast)::BIGINT AS base_units,
       sum(units)::BIGINT AS scenario_units,
       count(*) FILTER (units > capacity AND forecast <= capacity) AS newly_over,
       count(*) FILTER (units <= capacity AND forecast > capacity) AS relieved
FROM adjusted
GROUP BY scenario, week
