WITH first_run AS (WITH run AS (SELECT 51 AS end_week) SELECT * FROM $ten_week_documents),
     second_run AS (WITH run AS (SELECT 52 AS end_week) SELECT * FROM $ten_week_documents)
SELECT coalesce(a.doc_type, b.doc_type) AS doc_type, coalesce(a.week, b.week) AS week,
       coalesce(a.warehouse, b.warehouse) AS warehouse,
       CASE WHEN a.text IS NULL THEN 'insert' WHEN b.text IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       a.text AS old_text, b.text AS new_text
FROM first_run a FULL JOIN second_run b USING (id)
WHERE a.text IS DISTINCT FROM b.text
