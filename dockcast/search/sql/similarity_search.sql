WITH asked AS (
    SELECT 1 AS query_id, 'Which warehouses are at risk of exceeding capacity?' AS question, 5 AS num_results,
           NULL::STRUCT(week INT, warehouse VARCHAR, doc_type VARCHAR) AS filters
)
SELECT * EXCLUDE (query_id) FROM $hits_of_asked
