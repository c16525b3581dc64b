SELECT * EXCLUDE (change_type, version)
FROM $document_states
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC NULLS LAST) = 1 AND change_type != 'delete'
