WITH scaled AS (
    SELECT week, capacity, unnest([60, 100, 110, 140, 150]) AS factor_pct,
           trunc(forecast * unnest([0.6, 1.0, 1.1, 1.4, 1.5]::DOUBLE[]))::BIGINT AS units
    FROM $current_loads
)
SELECT factor_pct, week, sum(units)::BIGINT AS total_forecast, count(*) FILTER (units / capacity > 1.0) AS n_over,
       count(*) FILTER (units / capacity > 0.9 AND units / capacity <= 1.0) AS n_near,
       count(*) FILTER (units / capacity < 0.7) AS n_under, sum(greatest(units - capacity, 0))::BIGINT AS excess_units
FROM scaled
GROUP BY factor_pct, week
