-- Expects the relations asked, with the columns of questions, and cosines (query_id, id, cosine).
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)::INT AS rank,
       score, id, text, warehouse, week, doc_type
FROM (SELECT *, round(round(cosine, 13)::DECIMAL(18, 13), 6)::DOUBLE AS score FROM cosines)
JOIN asked USING (query_id) JOIN kb_documents USING (id)
WHERE (filters.week IS NULL OR filters.week = week)
  AND (filters.warehouse IS NULL OR filters.warehouse = warehouse)
  AND (filters.doc_type IS NULL OR filters.doc_type = doc_type)
QUALIFY rank <= coalesce(num_results, 5)
