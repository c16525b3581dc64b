SELECT query_id, filters.week AS week, coalesce(n_documents, 0) AS n_documents,
       concat(
           E'Answer the question using the context below.\n\nContext:\n', context, E'\n\nQuestion:\n', question
       ) AS prompt
FROM questions LEFT JOIN $week_context c ON c.week = filters.week
WHERE question IS NOT NULL AND filters.week IS NOT NULL
