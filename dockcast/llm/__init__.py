"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and storage.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""
