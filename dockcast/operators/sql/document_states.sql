SELECT *, 'snapshot' AS change_type, NULL::BIGINT AS version FROM kb_documents
UNION ALL
SELECT DISTINCT * EXCLUDE (committed_at) FROM kb_changes
