WITH placed AS (
    SELECT *, sum(length(text) + 2) OVER (
                  PARTITION BY week ORDER BY doc_type IS DISTINCT FROM 'warehouse', warehouse NULLS LAST, id
              )::BIGINT - length(text) - 2 AS start
    FROM kb_documents
    WHERE week IS NOT NULL AND text IS NOT NULL
), numbered AS (
    SELECT *, dense_rank() OVER (
                  PARTITION BY week ORDER BY start // 14002, start % 14002 + length(text) > 16000
              ) AS part
    FROM placed
)
SELECT week, part, count(*) AS n_documents, string_agg(text, E'\n\n' ORDER BY start) AS context
FROM numbered
GROUP BY week, part
