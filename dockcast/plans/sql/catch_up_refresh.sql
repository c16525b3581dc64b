WITH run AS (SELECT 52 AS end_week),
     early_feed AS (SELECT * FROM forecasts WHERE issued_at < TIMESTAMP '2026-11-02'),
     first_run AS (WITH forecasts AS (SELECT * FROM early_feed) SELECT * FROM $ten_week_documents),
     texts AS $ten_week_documents
SELECT n.doc_type, n.week, n.warehouse, forecast, status, n.text, slots,
       CASE WHEN o.id IS NULL THEN 'inserted' WHEN o.text != n.text THEN 'updated' ELSE 'unchanged' END AS action
FROM $index_of_texts n
LEFT JOIN first_run o ON o.id = n.id
LEFT JOIN $write_forecast f ON f.week = n.week AND f.warehouse = n.warehouse
