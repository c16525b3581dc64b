SELECT ['tier_week', 'tier', 'week', 'total'][grouping(tier, week) + 1] AS grain,
       tier, week, sum(forecast)::BIGINT AS total_forecast, sum(capacity)::BIGINT AS total_capacity,
       total_forecast / total_capacity AS utilization,
       count(*) FILTER (status = 'critical_overflow') AS n_critical,
       count(*) FILTER (status = 'overflow') AS n_overflow,
       count(*) FILTER (status = 'high') AS n_high, count(*) FILTER (status = 'normal') AS n_normal
FROM (
    SELECT * REPLACE (if(tier IN ('large', 'medium'), tier, 'small') AS tier)
    FROM $current_loads LEFT JOIN warehouses USING (warehouse)
)
GROUP BY CUBE (tier, week)
HAVING count(*) > 0
