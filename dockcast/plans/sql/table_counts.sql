SELECT 'forecast_data' AS table_name, NULL AS doc_type, count(*) AS n_rows FROM $write_forecast HAVING n_rows > 0
UNION ALL
SELECT 'knowledge_base', doc_type, count(*) FROM $write_knowledge_base GROUP BY doc_type
