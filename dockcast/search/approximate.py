"""Approximate nearest-neighbour (ANN) search, for when there are too many requests and documents for brute force.

Documents are clustered into cells, and each request probes only its nearest cells (an inverted file, or IVF,
index; Sivic and Zisserman, 2003). Oversized cells are split recursively, so the cost per request is logarithmic
in the corpus size. Only cell selection is approximate; filters and scores are exact. Four safeguards maintain
recall and performance on difficult data:

* A request skips cells with no documents matching its filters and probes at least k others, so it always gets
  k hits if that many exist.
* Filters that match few documents fall back to exhaustive search.
* The probe count is calibrated on the data, against exact results for a fixed-size sample of requests.
* Among documents with identical vectors, only the first k by id are kept; the rest could never reach the top k.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.operators.skew import semi_join, adaptive_skew_join
from dockcast.schemas import FILTER_COLUMNS
from dockcast.search import exact
from dockcast.search.cells import Centres, TrainingSet, train_coarse_centroids
from dockcast.search.scoring import Scoring
from dockcast.search.subcells import (
    CELL_KEY,
    WHOLE_SCOPE,
    ProbeConfig,
    split_oversized_cells,
)
from dockcast.search.vectors import positions_in, unit_rows
from dockcast.session import materialize, materialize_measured

# Exhaustive search is cheaper when a filter matches fewer documents per cell than this.
_MIN_VECTORS_PER_CELL = 16


def approximate_nearest(
    requests: DataFrame, documents: DataFrame, probing: ProbeConfig = ProbeConfig()
) -> DataFrame:
    """Return a high-recall approximation of :func:`dockcast.search.exact.nearest`."""
    corpus = TrainingSet.of(documents.select("id", *FILTER_COLUMNS, "embedding"))
    documents = corpus.vectors
    within_k_limit = f"k <= {probing.largest_k:d}"
    requests, metrics = materialize_measured(
        exact.with_scope(requests),
        n_usual=f"count_if({within_k_limit})",
        largest_k=f"max(if({within_k_limit}, k, NULL))",
        filter_sets=exact.FILTER_SETS,
    )
    if not (corpus.size and metrics["n_usual"]):
        return exact.nearest(requests, documents, limits=probing.limits)
    centres = _train_top_level_centroids(corpus, probing)
    ann_requests = requests.filter(within_k_limit)
    members = semi_join(
        exact.explode_scopes(_assign_cells(documents, centres), metrics["filter_sets"]),
        ann_requests.select("scope"),
    )
    hits = exact.rank_hits(
        _probe(
            ann_requests,
            documents,
            _first_copies(members, metrics["largest_k"]),
            centres,
            probing,
        )
    )
    if metrics["n_usual"] == metrics["rows"]:
        return hits
    return hits.unionByName(
        exact.nearest(
            requests.filter(f"NOT {within_k_limit}"), documents, limits=probing.limits
        )
    )


def find_related_documents(
    documents: DataFrame,
    k: int = exact.DEFAULT_RESULTS,
    probing: ProbeConfig = ProbeConfig(),
    centres: Centres | None = None,
) -> DataFrame:
    """Return each document's k approximate nearest neighbours as ``id``, ``rank``, ``related_id`` and ``score``.

    Each distinct vector is queried once. Pass the ``centres`` of a stored cell index to skip centroid training.
    """
    corpus = TrainingSet.of(documents.select("id", "embedding"))
    documents = corpus.vectors.withColumn("scope", F.lit(exact.NO_FILTERS))
    # Request k + 1 hits, since a document usually matches itself and that hit is dropped.
    request_exprs = "vector_hash AS query_id", f"{k + 1:d} AS k", "embedding", "scope"
    if corpus.size:
        centres = centres or _train_top_level_centroids(corpus, probing)
        members = _first_copies(_assign_cells(documents, centres), k + 1)
        hits = _probe(
            members.filter("copy = 1").selectExpr(*request_exprs),
            documents,
            members,
            centres,
            probing,
        )
    else:
        hits = exact.broadcast_search(
            _with_vector_hash(documents).selectExpr(*request_exprs).toArrow(),
            documents,
            Scoring(),
        )
    sorted_hits = F.expr("sort_array(collect_list(struct(rank, id, score))) AS best")
    hits_by_query = exact.rank_hits(hits).groupBy("query_id").agg(sorted_hits)
    return (
        _with_vector_hash(documents)
        .join(materialize(hits_by_query), F.expr("vector_hash = query_id"))
        .selectExpr(
            "id",
            f"posexplode(slice(filter(best, hit -> hit.id != id), 1, {k:d})) AS (place, hit)",
        )
        .selectExpr("id", "place + 1 AS rank", "hit.id AS related_id", "hit.score")
    )


def _train_top_level_centroids(corpus: TrainingSet, probing: ProbeConfig) -> Centres:
    return train_coarse_centroids(corpus, min(math.isqrt(corpus.size), probing.fan_out))


def _with_vector_hash(documents: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the vector, which is a much cheaper sort and join key than the vector itself."""
    return documents.selectExpr(
        "*",
        "hex(xxhash64(embedding)) || '-' || hex(xxhash64(1, embedding)) AS vector_hash",
    )


def _assign_cells(documents: DataFrame, centres: Centres) -> DataFrame:
    return _with_vector_hash(documents).withColumn("cell", centres.cell_of())


def _first_copies(members: DataFrame, k: int) -> DataFrame:
    duplicate_rank = (
        "row_number() OVER (PARTITION BY vector_hash, scope ORDER BY id) AS copy"
    )
    return materialize(
        members.selectExpr(
            *CELL_KEY, "id", "embedding", "vector_hash", duplicate_rank
        ).filter(f"copy <= {k:d}")
    )


def _probe(
    requests: DataFrame,
    documents: DataFrame,
    members: DataFrame,
    centres: Centres,
    probing: ProbeConfig,
) -> DataFrame:
    """Return the top hits from each cell that a request probes. ``members`` holds the documents by scope and cell."""
    large_scopes, metrics = materialize_measured(
        _find_large_scopes(members, centres), fullest="coalesce(max(fullest), 0)"
    )
    members = adaptive_skew_join(
        members, large_scopes.select("scope", "fullest"), ["scope"], "left"
    ).selectExpr(
        "scope", f"if(fullest IS NULL, {WHOLE_SCOPE}, cell) AS cell", "id", "embedding"
    )
    requests = adaptive_skew_join(
        requests, large_scopes.select("scope", "empty_cells"), ["scope"], "left"
    )
    calibration_hits = _sample_exact_hits(
        requests.filter("empty_cells IS NOT NULL"), documents, centres, probing
    )
    probe_cells = _cells_to_visit(centres, probing.cells_needed(calibration_hits))
    requests = materialize(
        requests.select(
            "query_id", "k", "embedding", "scope", probe_cells.alias("cells")
        )
    )
    probes = requests.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")
    if metrics["fullest"] > probing.crowded:
        probes, members = split_oversized_cells(
            requests.drop("cells"), probes, members, calibration_hits, probing
        )
    return exact.in_tiles(probes, members, CELL_KEY, Scoring(), probing.limits)


def _find_large_scopes(members: DataFrame, centres: Centres) -> DataFrame:
    """Return scopes large enough for IVF search, with their ``empty_cells`` and maximum cell size (``fullest``)."""
    return (
        members.groupBy(*CELL_KEY)
        .count()
        .groupBy("scope")
        .agg(
            F.expr("sum(count) AS n_members"),
            F.expr("max(count) AS fullest"),
            F.expr(
                f"array_except(sequence(0, {centres.count - 1}), collect_list(cell)) AS empty_cells"
            ),
        )
        .filter(f"n_members >= {_MIN_VECTORS_PER_CELL * centres.count}")
    )


def _centroid_similarities(
    centres: Centres, embeddings: pa.Array, empty_cells: pa.Array
) -> np.ndarray:
    """Return each request's cosine similarity to each centroid, or ``-inf`` for cells that are empty in its scope."""
    similarities = centres.cosines(unit_rows(embeddings))
    similarities[
        pc.list_parent_indices(empty_cells).to_numpy(), empty_cells.flatten().to_numpy()
    ] = -np.inf
    return similarities


def _nearest_cells(
    centres: Centres, embeddings: pa.Array, empty_cells: pa.Array, counts: pa.Array
) -> pa.Array:
    ranked_cells = np.argsort(
        -_centroid_similarities(centres, embeddings, empty_cells), axis=1
    )
    probe_cells = (
        cells[:count].tolist() or [WHOLE_SCOPE]
        for cells, count in zip(ranked_cells, counts.to_pylist())
    )
    return pa.array(probe_cells, pa.list_(pa.int32()))


def _cells_to_visit(centres: Centres, n_probes: int) -> Column:
    @F.arrow_udf("array<int>")
    def select_probe_cells(
        embeddings: pa.Array, empty_cells: pa.Array, counts: pa.Array
    ) -> pa.Array:
        chunks = centres.slices(len(embeddings))
        return pa.concat_arrays(
            [
                _nearest_cells(
                    centres, embeddings[chunk], empty_cells[chunk], counts[chunk]
                )
                for chunk in chunks
            ]
        )

    probe_count = f"if(empty_cells IS NULL, 0, least(greatest(k, {n_probes}), {centres.count} - size(empty_cells)))"
    return select_probe_cells("embedding", "empty_cells", F.expr(probe_count))


def _sample_exact_hits(
    requests: DataFrame, documents: DataFrame, centres: Centres, probing: ProbeConfig
) -> pa.Table:
    """Return exact hits for a fixed-size sample of requests, each with its cell's ``rank`` in the probe order."""
    unfiltered, filtered = (
        requests.filter(f"scope {op} '{exact.NO_FILTERS}'").orderBy(
            F.xxhash64("query_id")
        )
        for op in ("=", "!=")
    )
    sample_requests = unfiltered.limit(probing.trial_requests).unionByName(
        filtered.limit(probing.trial_requests)
    )
    sample_requests = sample_requests.withColumn(
        "k", F.expr(f"least(k, {probing.trial_results:d})")
    ).toArrow()
    hits = exact.rank_hits(
        exact.broadcast_search(sample_requests, documents, Scoring(("id", "embedding")))
    ).toArrow()
    hit_requests = sample_requests.take(
        positions_in(hits["query_id"], sample_requests["query_id"])
    )
    ranks = np.zeros(len(hits), np.int64)
    if len(hits):
        similarities = _centroid_similarities(
            centres,
            hit_requests["embedding"].combine_chunks(),
            hit_requests["empty_cells"].combine_chunks(),
        )
        hit_cells = centres.nearest(unit_rows(hits["embedding"].combine_chunks()))
        ranks = (
            similarities >= np.take_along_axis(similarities, hit_cells[:, None], axis=1)
        ).sum(axis=1)
    return (
        hit_requests.select(["query_id", "k", "scope"])
        .append_column("id", hits["id"])
        .append_column("rank", [ranks])
    )
