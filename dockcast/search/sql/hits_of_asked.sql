-- Expects the relation asked, with the columns of questions. The extra slot keeps the pairs that share no word.
WITH d AS (
    SELECT * FROM $embed_text WHERE slot IS NOT NULL
), q AS (
    WITH texts AS (SELECT query_id AS id, question AS text FROM asked) SELECT * FROM $weights_of_texts
), cosines AS (
    SELECT q.id AS query_id, d.id, sum(q.weight * d.weight) AS cosine
    FROM (SELECT * FROM q UNION SELECT id, -1, 0 FROM q) q
    JOIN (SELECT * FROM d UNION SELECT id, -1, 0 FROM d) d USING (slot)
    GROUP BY q.id, d.id
)
SELECT * FROM $best_of_cosines
