SELECT table_name, generate_subscripts(definitions, 1)::INT AS ordinal,
       split_part(unnest(definitions), ' ', 1) AS column_name, split_part(unnest(definitions), ' ', 2) AS data_type,
       change_feed, row_count
FROM (
    SELECT 'forecast_data' AS table_name, false AS change_feed, 0 AS row_count,
           ['week int', 'warehouse string', 'forecast int', 'capacity int', 'prev_forecast int',
            'change_pct double', 'utilization double', 'status string'] AS definitions
    UNION ALL
    SELECT 'knowledge_base', true, count(*),
           ['id string', 'week int', 'warehouse string', 'doc_type string', 'text string']
    FROM kb_documents
)
