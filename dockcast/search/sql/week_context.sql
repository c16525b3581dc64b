SELECT week, count(*) AS n_documents, sum(length(text))::BIGINT + 2 * (count(*) - 1) AS n_chars,
       string_agg(text, E'\n\n' ORDER BY doc_type IS DISTINCT FROM 'warehouse', warehouse NULLS LAST, id) AS context
FROM kb_documents
WHERE week IS NOT NULL AND text IS NOT NULL
GROUP BY week
