WITH fresh AS $current_documents
SELECT n.*, if(o.id IS NULL, 'insert', 'update') AS change_type,
       o.id IS NULL OR o.text IS DISTINCT FROM n.text AS text_changed
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM kb_documents) n LEFT JOIN kb_documents o ON o.id = n.id
UNION ALL
SELECT *, 'delete', true FROM kb_documents WHERE id NOT IN (SELECT id FROM fresh)
