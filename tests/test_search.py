import math
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockcast.portable_sql import load_statement
from dockcast.search import approximate, cells, exact, queries, subcells, weighted
from dockcast.search.cell_index import CellIndex
from dockcast.search.exact import Limits
from dockcast.search.index import MissingIndexError
from dockcast.search.subcells import ProbeConfig
from dockcast.search.weighted import weighted_search
from dockcast.sources.inputs import read_input, read_inputs
from dockcast.sources.search_log import decode_hits, deduplicate_requests
from tests.brute_force import DOCUMENTS, BruteForce, direction
from tests.helpers import (
    SimulatedJobFailure,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    stop_before_commit,
    write_tables,
)

SMALL_TILES = Limits(broadcast_requests=0, tile_requests=4, tile_documents=9)
HIT_KEY_AND_SCORE = ("query_id", "rank", "id", "score")
LOGGED_REQUESTS_SQL = "SELECT DISTINCT request_id AS query_id, num_results, filters, embedding FROM search_log"
DOCUMENT_REQUESTS_SQL = f"SELECT id AS query_id, embedding {DOCUMENTS}"


@pytest.fixture(scope="module")
def shapeless_dir(tmp_path_factory):
    """Write unclustered vectors, a third of them duplicates, with doc_type set by the sign of the first dimension."""
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((2400, 64))
    vectors[::3] = vectors[0]
    doc_types = np.where(vectors[:, 0] > 0, "warehouse", "network_summary").tolist()
    filters = [
        None,
        None,
        {"doc_type": "warehouse"},
        {"doc_type": "network_summary"},
        {"week": 3},
    ]
    query_vectors = np.vstack(
        [rng.standard_normal((300, 64)), vectors[:1].repeat(20, axis=0)]
    )
    return write_tables(
        tmp_path_factory.mktemp("shapeless"),
        kb_documents=[
            (f"d{n}", n % 40, None, doc_type) for n, doc_type in enumerate(doc_types)
        ],
        kb_vectors=[(f"d{n}", vector) for n, vector in enumerate(vectors.tolist())],
        search_log=[
            (n, None, None, [1, 5, 8][n % 3], filters[n % 5], v)
            for n, v in enumerate(query_vectors.tolist())
        ],
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "shapeless_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("limits", [Limits(), SMALL_TILES], ids=["broadcast", "tiles"])
def test_broadcast_and_tiled_exact_search_match_reference_sql(
    spark, awkward_dir, store, large_plans, small_batches, limits
):
    questions, documents, vectors = read_inputs(
        spark, awkward_dir, "questions", "kb_documents", "kb_vectors"
    )
    with mock.patch.object(exact, "in_tiles", wraps=exact.in_tiles) as in_tiles_spy:
        results = {
            "vector_search": exact.search_external_vectors(
                questions, documents, vectors, limits
            ),
            "batch_search": queries.get_or_build_snapshot_index(
                store, awkward_dir
            ).search_all(questions, limits),
            "weighted_text_search": weighted_search(
                questions, documents, limits
            ).select(*HIT_KEY_AND_SCORE),
        }
    assert in_tiles_spy.call_count == (len(results) if limits is SMALL_TILES else 0)
    for name, hits in results.items():
        assert_same_rows(hits, run_sql(awkward_dir, load_statement(name)))


def test_weighted_search_matches_reference_sql_with_partial_vocabulary_broadcast(
    spark, awkward_dir, large_plans, monkeypatch
):
    monkeypatch.setattr(weighted, "COMMON_WORDS", 20)
    hits = queries.weighted_text_search(spark, awkward_dir)
    assert_same_rows(hits, run_sql(awkward_dir, load_statement("weighted_text_search")))


def test_responses_decode_to_original_hits(spark, awkward_dir):
    log = queries.search_responses(spark, awkward_dir).selectExpr(
        "query_id AS request_id", "0 AS asked_at", "response"
    )
    expected = run_sql(awkward_dir, load_statement("batch_search"))
    decoded = decode_hits(log).withColumnRenamed("request_id", "query_id")
    assert_same_rows(decoded.select(expected.column_names), expected)


def test_approximate_search_meets_recall_target(spark, any_dir):
    BruteForce.of_tables(any_dir, LOGGED_REQUESTS_SQL).check(
        collect_sorted_rows(queries.approximate_search(spark, any_dir)), recall=0.9
    )


def test_related_documents_meet_recall_target(spark, any_dir):
    BruteForce.of_tables(any_dir, DOCUMENT_REQUESTS_SQL).check(
        collect_sorted_rows(queries.related_documents(spark, any_dir)), recall=0.9
    )


def test_approximate_hits_are_independent_of_partitioning_and_tile_size(
    spark, shapeless_dir, large_plans
):
    documents = queries.documents_with_vectors(spark, shapeless_dir)
    small_tile_config = ProbeConfig(limits=Limits(tile_requests=300, tile_documents=20))
    assert_same_rows(
        approximate.find_related_documents(
            documents.repartition(5), probing=small_tile_config
        ),
        approximate.find_related_documents(documents),
    )


@pytest.mark.parametrize("folder", ["data_dir", "shapeless_dir"])
def test_hierarchical_cells_meet_recall_target(spark, request, folder):
    folder = request.getfixturevalue(folder)
    logged_requests = deduplicate_requests(
        read_input(spark, folder, "search_log")
    ).withColumnRenamed("request_id", "query_id")
    documents = queries.documents_with_vectors(spark, folder)
    probe_config = ProbeConfig(fan_out=6, crowded=documents.count() // 50)
    with mock.patch.object(subcells, "_divide", wraps=subcells._divide) as divide_spy:
        hits = collect_sorted_rows(
            approximate.approximate_nearest(
                exact.build_external_requests(logged_requests), documents, probe_config
            ).select(*HIT_KEY_AND_SCORE)
        )
    assert divide_spy.call_count >= 2
    BruteForce.of_tables(folder, LOGGED_REQUESTS_SQL).check(hits, recall=0.9)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_compact_index_scores_are_within_tolerance_of_exact_scores(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    hits = collect_sorted_rows(queries.compact_index_search(spark, folder))
    BruteForce.of_tables(folder, "FROM questions").check(
        hits, recall=0.9, score_error=0.016
    )


def test_vectors_are_assigned_to_nearest_centroid(spark, any_dir):
    unit_vectors = {
        id: direction(vector)
        for id, vector in zip(*run_sql(any_dir, "FROM kb_vectors").to_pydict().values())
    }
    ids, assignments, similarities = map(
        np.array, zip(*collect_sorted_rows(queries.index_cells(spark, any_dir)))
    )
    assert list(ids) == sorted(
        id for id, vector in unit_vectors.items() if vector is not None
    )
    vectors = np.array([unit_vectors[id] for id in ids])
    nonempty_cells, cell_indices = np.unique(assignments, return_inverse=True)
    n_cells = math.ceil(math.sqrt(len(ids)))
    assert (
        0 <= nonempty_cells.min()
        and nonempty_cells.max() < n_cells
        and len(nonempty_cells) >= n_cells / 2
    )
    cosines = (
        vectors
        @ np.array(
            [
                direction(vectors[assignments == cell].mean(axis=0))
                for cell in nonempty_cells
            ]
        ).T
    )
    assert similarities == pytest.approx(
        cosines[np.arange(len(ids)), cell_indices], abs=1e-9
    )
    assert (cosines.max(axis=1) <= similarities + 1e-6).mean() >= 0.95
    assert len(np.unique(np.column_stack([vectors, assignments]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )


def test_cell_index_stores_centroids_and_is_independent_of_partitioning(
    spark, shapeless_dir, store
):
    vectors = read_input(spark, shapeless_dir, "kb_vectors")
    index = CellIndex(store).build(vectors)
    stored_vectors = index.vectors.read()
    cell_sizes = index.centre_table.read().select("cell", "n_vectors")
    assert collect_sorted_rows(cell_sizes) == collect_sorted_rows(
        stored_vectors.groupBy("cell").count()
    )
    assert all(
        pq.read_table(file)["cell"].to_pandas().is_monotonic_increasing
        for file in stored_vectors.inputFiles()
    )
    assert_same_rows(index.build(vectors.repartition(7)).vectors.read(), stored_vectors)


def test_clustering_raises_on_non_convergence_or_too_many_cells(
    spark, shapeless_dir, monkeypatch
):
    training_set = cells.TrainingSet.of(read_input(spark, shapeless_dir, "kb_vectors"))
    with pytest.raises(RuntimeError, match="not settled"):
        cells.cluster_until_converged(training_set, 20, tolerance=0, max_passes=1)
    monkeypatch.setattr(cells, "MAX_CENTRE_ELEMENTS", 19 * 64)
    with pytest.raises(ValueError, match="too many"):
        cells.cluster_until_converged(training_set, 20)


def test_large_top_k_meets_recall_target_and_outlier_does_not_affect_other_requests(
    spark, shapeless_dir
):
    documents = queries.documents_with_vectors(spark, shapeless_dir)
    vectors = np.random.default_rng(5).standard_normal((41, 64)).tolist()
    rows = [
        (query_id, None, 5_000 if query_id == 40 else 120, None, vector)
        for query_id, vector in enumerate(vectors)
    ]
    questions = create_df(spark, "questions", rows)
    with mock.patch.object(
        approximate, "_first_copies", wraps=approximate._first_copies
    ) as first_copies_spy:
        hits = collect_sorted_rows(
            approximate.approximate_nearest(
                exact.build_external_requests(questions), documents
            ).select(*HIT_KEY_AND_SCORE)
        )
    assert first_copies_spy.call_args.args[1] == 120
    BruteForce(questions.toArrow().to_pylist(), documents.toArrow().to_pylist()).check(
        hits, recall=0.9
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_stored_cell_search_meets_recall_target(spark, request, folder):
    folder = request.getfixturevalue(folder)
    hits = queries.stored_cell_search(spark, folder)
    BruteForce.of_tables(folder, "FROM questions").check(
        collect_sorted_rows(hits.select(*HIT_KEY_AND_SCORE)), recall=0.9
    )
    assert set(collect_sorted_rows(hits["id", "cell"])) <= set(
        collect_sorted_rows(queries.index_cells(spark, folder)["id", "cell"])
    )


def test_searches_use_stored_cells_without_training_or_writing(
    spark, shapeless_dir, store
):
    documents = queries.documents_with_vectors(spark, shapeless_dir)
    index = CellIndex(store)
    search_log = read_input(spark, shapeless_dir, "search_log")
    requests = exact.build_external_requests(
        search_log.withColumnRenamed("request_id", "query_id")
    )
    with stop_before_commit("cell_centres"), pytest.raises(SimulatedJobFailure):
        index.build(documents)
    with pytest.raises(MissingIndexError):
        index.search(requests, documents)
    index.build(documents)
    with mock.patch.object(
        cells, "_seeds", side_effect=AssertionError
    ), stop_before_commit("cell_vectors"):
        hits = collect_sorted_rows(
            index.search(requests, documents).select(*HIT_KEY_AND_SCORE)
        )
        related_hits = collect_sorted_rows(
            approximate.find_related_documents(documents, centres=index.centres())
        )
    BruteForce.of_tables(shapeless_dir, LOGGED_REQUESTS_SQL).check(hits, recall=0.9)
    BruteForce.of_tables(shapeless_dir, DOCUMENT_REQUESTS_SQL).check(
        related_hits, recall=0.9
    )


def test_search_probes_only_a_subset_of_stored_cells(spark, store):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((30, 64)).repeat(
        100, axis=0
    ) + 0.2 * rng.standard_normal((3_000, 64))
    index = CellIndex(store).build(
        create_df(
            spark, "kb_vectors", [(f"d{n}", v) for n, v in enumerate(vectors.tolist())]
        )
    )
    question = exact.build_external_requests(
        create_df(spark, "questions", [(1, None, 3, None, vectors[7].tolist())])
    )
    with mock.patch.object(exact, "in_tiles", wraps=exact.in_tiles) as in_tiles_spy:
        hits = index.search(
            question,
            create_df(spark, "kb_documents", [(f"d{n}",) for n in range(3_000)]),
        )
    assert collect_sorted_rows(hits.select(*HIT_KEY_AND_SCORE))[0] == (1, 1, "d7", 1.0)
    assert in_tiles_spy.call_args.args[1].count() < 3_000 / 4


def test_sync_assigns_new_vectors_to_nearest_cell_without_updating_centroids(
    spark, data_dir
):
    documents = run_sql(data_dir, f"SELECT id, week, embedding {DOCUMENTS}").to_pylist()
    unit_vectors = {
        row["id"]: direction(row["embedding"])
        for row in documents
        if direction(row["embedding"]) is not None
    }
    initial_ids = {
        row["id"] for row in documents if row["week"] is not None and row["week"] <= 42
    } & unit_vectors.keys()
    current_ids = (
        set(run_sql(data_dir, load_statement("current_documents"))["id"].to_pylist())
        & unit_vectors.keys()
    )
    rows = collect_sorted_rows(queries.sync_cells(spark, data_dir))
    assert [
        (id, old_cell is not None, new_cell is not None)
        for id, old_cell, new_cell, _ in rows
    ] == [
        (id, id in initial_ids, id in current_ids)
        for id in sorted(initial_ids | current_ids)
    ]
    nonempty_cells = {old_cell for _, old_cell, *_ in rows} - {None}
    centroids = {
        cell: direction(
            np.mean(
                [unit_vectors[id] for id, old_cell, *_ in rows if old_cell == cell],
                axis=0,
            )
        )
        for cell in nonempty_cells
    }
    for id, old_cell, new_cell, similarity in rows:
        assert None in (old_cell, new_cell) or old_cell == new_cell
        assert similarity == pytest.approx(
            unit_vectors[id] @ centroids[old_cell if new_cell is None else new_cell],
            abs=1e-9,
        )
        assert (
            old_cell is not None
            or similarity
            >= max(unit_vectors[id] @ centroid for centroid in centroids.values())
            - 1e-6
        )


def test_search_reflects_sync_retried_after_failure(spark, store):
    def create_vectors(ids):
        return create_df(
            spark, "kb_vectors", [(id, np.eye(64)[ord(id) % 64].tolist()) for id in ids]
        )

    index = CellIndex(store).build(create_vectors("abcd"))
    with stop_before_commit("cell_vectors"), pytest.raises(SimulatedJobFailure):
        index.sync(create_vectors("bcde"))
    assert [index.sync(create_vectors("bcde")) for _ in range(2)] == [
        {"rows": 2, "deleted": 1},
        {"rows": 0, "deleted": 0},
    ]
    question = exact.build_external_requests(
        create_df(spark, "questions", [(1, None, 9, None, [1.0] * 64)])
    )
    hits = index.search(question, create_df(spark, "kb_documents", "abcde"))
    assert (
        collect_sorted_rows(hits.select("id")) == [("b",), ("c",), ("d",), ("e",)]
        and index.centre_table.version == 1
    )


def test_build_requests_defaults_optional_columns_and_rejects_unknown_filters(spark):
    questions = create_df(
        spark, {"query_id": "bigint", "embedding": "array<float>"}, [(1, [1.0])]
    )
    assert collect_sorted_rows(exact.build_requests(questions)) == [
        (1, 5, None, None, None, [1.0])
    ]
    with pytest.raises(ValueError, match="tier"):
        exact.build_requests(
            questions.selectExpr("*", "struct('large' AS tier) AS filters")
        )


@pytest.mark.parametrize("n_cells", [128, 1_024])
def test_cell_selection_memory_is_bounded_regardless_of_cell_count(spark, n_cells):
    rng = np.random.default_rng(3)
    centroids = cells.Centres(spark, rng.standard_normal((n_cells, 64)))
    vectors = rng.standard_normal((10_000, 64))
    empty_cells = [[n % n_cells] for n in range(len(vectors))]
    probe_counts = [n % 7 for n in range(len(vectors))]
    batch = pa.array(vectors.tolist()), pa.array(empty_cells), pa.array(probe_counts)
    with mock.patch.object(approximate.F, "arrow_udf") as arrow_udf_mock:
        approximate._cells_to_visit(centroids, 4)
    (select_cells,) = arrow_udf_mock.return_value.call_args.args
    tracemalloc.start()
    try:
        selected_cells, (_, peak_bytes) = (
            select_cells(*batch),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * 2**20
    cosines = centroids.cosines(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    np.put_along_axis(cosines, np.array(empty_cells), -np.inf, axis=1)
    expected = [
        np.argsort(-row)[:count].tolist() or [subcells.WHOLE_SCOPE]
        for row, count in zip(cosines, probe_counts)
    ]
    assert selected_cells.to_pylist() == expected
