WITH synced AS $current_documents,
     old_hits AS $batch_search,
     old_answers AS $rag_answers,
     new_hits AS (WITH kb_documents AS (SELECT * FROM synced) SELECT * FROM $batch_search),
     new_answers AS (WITH kb_documents AS (SELECT * FROM synced) SELECT * FROM $rag_answers),
     gained AS (SELECT query_id, count(*) AS n FROM new_hits ANTI JOIN old_hits USING (query_id, id) GROUP BY query_id)
SELECT query_id, a.n_hits, coalesce(n, 0)::INT AS n_new_hits, a.user_message != o.user_message AS asked_again,
       a.user_message, a.answer
FROM new_answers a JOIN old_answers o USING (query_id) LEFT JOIN gained USING (query_id)
