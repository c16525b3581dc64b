WITH found AS $vector_search
SELECT query_id, coalesce(n_hits, 0) AS n_hits, coalesce(context, '') AS context
FROM questions LEFT JOIN $context_of_hits USING (query_id)
