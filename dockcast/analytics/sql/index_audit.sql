SELECT coalesce(d.id, v.id) AS id,
       CASE WHEN d.id IS NULL THEN 'orphan'
            WHEN v.id IS NULL THEN 'missing'
            WHEN embedding IS NULL THEN 'null_vector'
            WHEN len(embedding) != 64 THEN 'wrong_size'
            WHEN len([e FOR e IN embedding IF isfinite(e)]) < 64 THEN 'bad_element'
            WHEN len([e FOR e IN embedding IF e != 0]) = 0 THEN 'zero_vector' END AS problem,
       coalesce(length(text), 0) > 0 AS has_text
FROM kb_documents d FULL JOIN kb_vectors v ON v.id = d.id
WHERE problem IS NOT NULL
