WITH asked AS (
    SELECT * FROM questions
), elements AS (
    SELECT query_id, id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM (SELECT query_id, embedding FROM questions UNION ALL BY NAME SELECT id, embedding FROM kb_vectors)
    WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
      AND len([e FOR e IN embedding IF e != 0]) > 0
), cosines AS (
    SELECT q.query_id, d.id, sum(q.x * d.x) / sqrt(sum(q.x * q.x) * sum(d.x * d.x)) AS cosine
    FROM elements q JOIN elements d USING (place)
    WHERE q.query_id IS NOT NULL AND d.id IS NOT NULL
    GROUP BY q.query_id, d.id
)
SELECT * FROM $best_of_cosines
