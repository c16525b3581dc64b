SELECT *, (forecast - prev_forecast)::DOUBLE / nullif(prev_forecast, 0) AS change_pct
FROM $previous_forecast
