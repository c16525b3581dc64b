SELECT id, week, warehouse, doc_type, text, version, slots
FROM $sync_index LEFT JOIN (SELECT id, max(version) AS version FROM kb_changes GROUP BY id) USING (id)
