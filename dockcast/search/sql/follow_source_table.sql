WITH texts AS $current_documents
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.id IS NULL THEN 'deleted'
            WHEN n.text IS DISTINCT FROM o.text THEN 'text_changed'
            WHEN (n.week, n.warehouse, n.doc_type) IS DISTINCT FROM (o.week, o.warehouse, o.doc_type)
            THEN 'fields_changed'
            ELSE 'unchanged' END AS action,
       n.week, n.warehouse, n.doc_type, n.text, n.slots
FROM $index_of_texts n FULL JOIN kb_documents o ON o.id = n.id
