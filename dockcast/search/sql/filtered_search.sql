WITH asked AS (
    SELECT 1 AS query_id, 'forecast trend across all warehouses' AS question, 3 AS num_results,
           {week: NULL::INT, warehouse: NULL::VARCHAR, doc_type: 'network_summary'} AS filters
)
SELECT * EXCLUDE (query_id) FROM $hits_of_asked
