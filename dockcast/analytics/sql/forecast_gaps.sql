SELECT warehouse, week + 1 AS first_missing, next_week - 1 AS last_missing, next_week::BIGINT - week - 1 AS n_weeks
FROM (SELECT *, lead(week) OVER (PARTITION BY warehouse ORDER BY week) AS next_week FROM $current_forecasts)
WHERE n_weeks > 0
