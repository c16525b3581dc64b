SELECT * EXCLUDE (prev_forecast, change_pct) FROM $forecast_features WHERE capacity > 0
