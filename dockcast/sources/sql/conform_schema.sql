SELECT line_id, if(numbers[1] % 1 = 0, try_cast(numbers[1] AS INT), NULL) AS week, warehouse,
       if(numbers[3] % 1 = 0, try_cast(numbers[3] AS INT), NULL) AS forecast
FROM $upload_fields
