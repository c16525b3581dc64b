WITH judged AS (
    SELECT *, CASE WHEN warehouse IS NULL THEN 'malformed'
                   WHEN (numbers[1] % 1 = 0 AND numbers[1] BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
                       THEN 'bad_week'
                   WHEN warehouse = '' THEN 'no_warehouse'
                   WHEN (numbers[3] BETWEEN 0 AND 2147483647) IS NOT TRUE THEN 'bad_forecast' END AS defect
    FROM $upload_fields
)
SELECT line_id, file_name,
       if(line_id = max(line_id) OVER (PARTITION BY warehouse, numbers[1]), 'loaded', 'superseded') AS outcome,
       numbers[1]::INT AS week, warehouse, trunc(numbers[3])::INT AS forecast
FROM judged WHERE defect IS NULL
UNION ALL
SELECT line_id, file_name, defect, NULL, NULL, NULL FROM judged WHERE defect IS NOT NULL
