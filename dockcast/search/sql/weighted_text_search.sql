WITH asked AS (
    SELECT * FROM questions
), words AS (
    SELECT query_id, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word
    FROM (SELECT query_id, question AS text FROM questions UNION ALL BY NAME SELECT id, text FROM kb_documents)
), rarities AS (
    SELECT word, 1 + ln((SELECT count(DISTINCT id) + 1 FROM words) / (count(DISTINCT id) + 1)) AS rarity
    FROM words WHERE id IS NOT NULL GROUP BY word
), weights AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY query_id, id)) AS unit
    FROM (SELECT query_id, id, word, sum(rarity) AS weight FROM words JOIN rarities USING (word) GROUP BY ALL)
), cosines AS (
    SELECT q.query_id, d.id, sum(q.unit * d.unit) AS cosine
    FROM weights q JOIN weights d USING (word)
    WHERE q.query_id IS NOT NULL AND d.id IS NOT NULL
    GROUP BY q.query_id, d.id
)
SELECT query_id, rank, id, score FROM $best_of_cosines
