WITH featured AS $write_forecast
SELECT * FROM $documents_of_featured
