"""Embedding, indexing, nearest-neighbour search, prompts and answers."""
