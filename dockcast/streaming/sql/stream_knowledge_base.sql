SELECT * FROM $knowledge_base
