WITH featured AS $forecast_features
SELECT * FROM $documents_of_featured
