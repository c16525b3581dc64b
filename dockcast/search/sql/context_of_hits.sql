-- Expects the relation found (query_id, rank, text, warehouse, week, doc_type).
SELECT query_id, count(*)::INT AS n_hits,
       string_agg(
           format(
               E'[{}] Type: {} | Warehouse: {} | Week: {}\n{}', rank, coalesce(doc_type, 'None'),
               coalesce(warehouse, 'None'), coalesce(week::VARCHAR, 'None'), coalesce(text, 'None')
           ),
           E'\n\n---\n\n' ORDER BY rank
       ) AS context
FROM found
GROUP BY query_id
