SELECT *, lag(forecast) OVER (PARTITION BY warehouse ORDER BY week) AS prev_forecast
FROM $current_forecasts
