SELECT week, text FROM $knowledge_base WHERE doc_type = 'network_summary'
