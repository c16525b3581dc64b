SELECT * FROM kb_documents WHERE week = 30 AND doc_type = 'warehouse'
