WITH volumes AS $current_forecasts
SELECT * FROM $features_of_volumes
