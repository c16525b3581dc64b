-- Expects the one-row relation run (end_week).
WITH chains AS (
    SELECT warehouse, (SELECT end_week FROM run) + week_offset::BIGINT AS week, list(factor ORDER BY rule_id) AS factors
    FROM scenario_rules
    WHERE isfinite(factor) AND factor >= 0
    GROUP BY warehouse, week_offset
)
SELECT f.week, f.warehouse, forecast AS base_forecast,
       list_reduce(
           list_concat([forecast::DOUBLE], factors),
           lambda units, factor: trunc(least(units * factor, 2147483647))
       )::INT AS forecast,
       coalesce(len(factors), 0)::INT AS rules_applied
FROM $current_forecasts f LEFT JOIN chains USING (warehouse, week)
