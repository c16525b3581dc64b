SELECT request_id, asked_at, question, json_type(j, '/result') IS DISTINCT FROM 'OBJECT' AS failed,
       if(json_type(j, '/result/data_array') = 'ARRAY', json_extract(j, '$.result.data_array[*]'), []) AS hits
FROM (
    SELECT DISTINCT request_id, asked_at, question, if(json_valid(response), response, NULL) AS j FROM search_log
)
