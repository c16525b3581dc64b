WITH texts AS (SELECT * FROM kb_documents)
SELECT * FROM $index_of_texts
