WITH texts AS $current_documents
SELECT n.*, o.id IS NULL OR o.text IS DISTINCT FROM n.text AS embedded
FROM $index_of_texts n LEFT JOIN kb_documents o ON o.id = n.id
