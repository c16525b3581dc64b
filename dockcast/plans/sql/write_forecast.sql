WITH volumes AS $apply_scenarios
SELECT * FROM $features_of_volumes
