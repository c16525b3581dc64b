SELECT id, row_number() OVER (PARTITION BY id ORDER BY version NULLS FIRST)::INT AS edition,
       version AS from_version, to_version, week, warehouse, doc_type, text
FROM (SELECT *, lead(version) OVER (PARTITION BY id ORDER BY version NULLS FIRST) AS to_version FROM $document_states)
WHERE change_type != 'delete'
