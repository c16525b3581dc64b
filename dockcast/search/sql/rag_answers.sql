WITH found AS $batch_search
SELECT query_id, coalesce(n_hits, 0) AS n_hits, $user_message AS user_message,
       split_part(coalesce(context, ''), E'\n', 1) AS answer
FROM questions LEFT JOIN $context_of_hits USING (query_id)
WHERE question IS NOT NULL
