WITH texts AS (SELECT * FROM kb_documents)
SELECT id, slot, weight FROM texts LEFT JOIN $weights_of_texts USING (id)
