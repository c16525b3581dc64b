WITH corpus AS (
    SELECT * FROM $knowledge_base JOIN $utilization USING (warehouse, week)
), texts AS (
    SELECT id, text FROM corpus UNION ALL SELECT 'question', 'Which warehouses exceed capacity?'
), weights AS $weights_of_texts, scores AS (
    SELECT d.id, round(sum(d.weight * q.weight), 6) AS score
    FROM weights d JOIN weights q USING (slot)
    WHERE q.id = 'question'
    GROUP BY d.id
), judged AS (
    SELECT week, utilization > 1.0 AS is_over,
           row_number() OVER (PARTITION BY week ORDER BY coalesce(score, 0) DESC, warehouse) <= 50 AS is_hit
    FROM corpus LEFT JOIN scores USING (id)
)
SELECT week, (count(*) FILTER (is_hit))::INT AS n_hits, count(*) FILTER (is_over) AS n_over,
       (count(*) FILTER (is_hit AND is_over))::INT AS n_found,
       n_found / n_hits AS hit_precision, n_found / nullif(n_over, 0) AS hit_recall
FROM judged
GROUP BY week
