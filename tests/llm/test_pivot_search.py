import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm.pivot_search import Block, PivotIndex, quantise
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table

VECTORS = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force(queries, rows, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    "dimension, reach, block_rows", [(2, 3, 60), (3, 10**8, 8_192), (40, 1_000, 25)]
)
def test_search_matches_brute_force_with_ties_and_duplicates(
    spark, large_plans, dimension, reach, block_rows
):
    vectors = np.random.default_rng(dimension).integers(-reach, reach, (400, dimension))
    vectors[::3] = vectors[0]
    rows = [(i - 50, vector) for i, vector in enumerate(vectors.tolist())]
    index = PivotIndex.build(
        table(spark, VECTORS, rows).repartition(3), sample_size=100
    )
    hits = index.search(
        table(spark, VECTORS, rows[::5]), 7, exclude_same_id=True, block_rows=block_rows
    )
    assert collect_sorted_rows(hits) == brute_force(rows[::5], rows, 7)


def test_pivot_bound_prunes_most_candidates_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 64)).repeat(100, axis=0) + 0.1 * rng.normal(
        size=(2_000, 64)
    )
    vectors = (1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        int
    )
    block = Block.of(
        PivotIndex.build(
            table(spark, VECTORS, enumerate(vectors.tolist()))
        ).table.toArrow(),
        64,
    )
    for row in range(0, 2_000, 97):
        _, scores, n_evaluated = block.best(
            block.vectors[row], block.distances[:, row], 10
        )
        assert (
            scores.tolist() == sorted(vectors @ block.vectors[row], reverse=True)[:10]
        )
        assert n_evaluated <= 200


def test_search_handles_nulls_duplicate_ids_ragged_vectors_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [0, 0, 0]), (5, [2, 2])]
    dropped_rows = [
        (None, [9, 9, 9]),
        (6, None),
        (7, [9, None, 9]),
        (1, [1, 2, 3]),
        (5, [1, 9]),
    ]
    vectors = table(spark, VECTORS, valid_rows + dropped_rows).selectExpr(
        "*", "1 AS id", "2 AS score", "3 AS distances"
    )
    index = PivotIndex.build(vectors)
    assert collect_sorted_rows(
        index.search(vectors, 10, exclude_same_id=True)
    ) == brute_force(valid_rows, valid_rows, 10)
    assert collect_sorted_rows(
        index.search(table(spark, VECTORS, [(1, [1, 1, 1, 50])]), 1)
    ) == [(1, 1, 1, 6)]
    empty_df = table(spark, VECTORS, [])
    assert (
        index.search(empty_df, 3).collect()
        == PivotIndex.build(empty_df).search(vectors, 3).collect()
        == []
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0009],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    df = table(
        spark,
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}),
        enumerate(embeddings),
    )
    quantised = collect_sorted_rows(df.select("vec_id", quantise("embedding", 1024)))
    assert [vector for _, vector in quantised] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="integers"):
        PivotIndex.build(df, vector_col="embedding")


def test_build_rejects_vectors_that_could_overflow_scores(spark):
    with pytest.raises(ValueError, match="too large"):
        PivotIndex.build(table(spark, VECTORS, [(1, [2**40])]))
