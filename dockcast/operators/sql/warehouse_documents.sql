SELECT week, warehouse, text FROM $knowledge_base WHERE doc_type = 'warehouse'
