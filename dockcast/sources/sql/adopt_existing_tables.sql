WITH stored AS (
    SELECT 'adopted' AS stage, 'forecast_data' AS table_name, week, forecast AS amount,
           ['revision_id', 'warehouse', 'week', 'forecast', 'issued_at'] AS column_names
    FROM forecasts
    UNION ALL
    SELECT 'refreshed', 'forecast_data', week, forecast,
           ['week', 'warehouse', 'forecast', 'capacity', 'prev_forecast', 'change_pct', 'utilization', 'status']
    FROM $write_forecast
    UNION ALL
    SELECT stage, 'knowledge_base', week, length(text), ['id', 'week', 'warehouse', 'doc_type', 'text']
    FROM (SELECT 'adopted' AS stage, * FROM kb_documents UNION ALL SELECT 'refreshed', * FROM $write_knowledge_base)
)
SELECT stage, table_name, week, count(*) AS n_rows, coalesce(sum(amount), 0)::BIGINT AS total, column_names,
       table_name = 'knowledge_base' AS change_feed
FROM stored
GROUP BY ALL
