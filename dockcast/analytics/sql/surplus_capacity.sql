SELECT warehouse, capacity, count(*) AS n_weeks, count(*) FILTER (utilization < 0.7) AS weeks_under,
       (sum(capacity - forecast) FILTER (utilization < 0.7))::BIGINT AS spare_units,
       min(utilization) AS min_utilization, max(week) FILTER (utilization < 0.7) AS last_week_under
FROM $current_loads
GROUP BY warehouse, capacity
HAVING weeks_under > 0
