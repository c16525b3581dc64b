SELECT * EXCLUDE (text) FROM $knowledge_base WHERE doc_type = 'warehouse'
