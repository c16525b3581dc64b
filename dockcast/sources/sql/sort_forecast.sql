SELECT row_number() OVER (ORDER BY warehouse, week) AS ordinal, warehouse, week, forecast
FROM $current_forecasts
