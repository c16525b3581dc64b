SELECT week, warehouse, forecast
FROM forecasts
WHERE warehouse IS NOT NULL AND week IS NOT NULL AND forecast >= 0
QUALIFY row_number() OVER (PARTITION BY warehouse, week ORDER BY revision_id DESC) = 1
