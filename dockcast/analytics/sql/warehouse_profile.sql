SELECT warehouse, capacity, count(*) AS n_weeks, count(*) FILTER (utilization > 1.0) AS weeks_over,
       avg(utilization) AS mean_utilization, max(utilization) AS peak_utilization,
       first(week ORDER BY utilization DESC, week) AS peak_week, max(status) FILTER (week = 52) AS end_status
FROM $current_loads
GROUP BY warehouse, capacity
