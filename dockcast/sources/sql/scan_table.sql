SELECT doc_type, week, text FROM kb_documents
