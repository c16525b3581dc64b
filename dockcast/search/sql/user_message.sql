-- A scalar subquery over the columns context and question of the enclosing row.
SELECT concat(
    E'Use the following planning documents to answer the question.\n\nCONTEXT:\n', context, E'\n\nQUESTION: ', question,
    E'\n\nAnswer concisely, referencing specific warehouses and weeks where relevant.'
)
