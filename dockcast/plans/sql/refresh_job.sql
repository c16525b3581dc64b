WITH texts AS $write_knowledge_base
SELECT * FROM $index_of_texts
