SELECT * FROM $forecast_features
