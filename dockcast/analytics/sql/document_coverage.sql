WITH described AS (
    SELECT DISTINCT warehouse, week, true AS has_document
    FROM kb_documents
    WHERE doc_type = 'warehouse' AND warehouse IS NOT NULL AND week IS NOT NULL AND length(text) > 0
)
SELECT week, count(forecast) AS n_forecasts, count(*) FILTER (has_document IS NULL) AS n_undescribed,
       count(*) FILTER (utilization > 1.0) AS n_over,
       count(*) FILTER (utilization > 1.0 AND has_document IS NULL) AS n_over_undescribed,
       count(*) FILTER (forecast IS NULL) AS n_orphans
FROM $current_loads FULL JOIN described USING (warehouse, week)
GROUP BY week
