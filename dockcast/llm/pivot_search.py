"""Exact top-k inner product search using a table of distances to pivots (Mico, Oncina and Vidal, 1994).

By the triangle inequality, the distance ``d`` between a query and a vector is at least the difference between their
distances to any pivot. The largest such difference is a lower bound on ``d``, which gives an upper bound on the inner
product ``(|q|^2 + |x|^2 - d^2) / 2``. Candidates are evaluated in descending order of that bound until it falls below
the k-th best score.

Queries and candidates are cogrouped in blocks of bounded size, so neither side is broadcast and at most k rows are
emitted per query and block. Pruning depends on the data: it is most effective when the vectors have low intrinsic
dimensionality or form tight clusters, and negligible when they are spread uniformly over many dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.frames import deduplicate_by_id
from dockcast.session import Scratch, materialize_measured

_INDEX_SCHEMA = "id long, vector array<long>, distances array<double>"


def quantise(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision, or null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors and their distances to the pivots.

    In both the index and the queries, rows with a null id, vector or component are dropped. Rows are deduplicated
    by id, keeping the maximum vector. Short and empty vectors are zero-padded, and other columns are ignored.
    A vector large enough for scores to overflow 64 bits raises an error.
    """

    pivots: np.ndarray
    table: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_pivots: int = 32,
        sample_size: int = 2_000,
        id_col: str = "vec_id",
        vector_col: str = "vector",
    ) -> "PivotIndex":
        """Index all vectors, selecting pivots by farthest-first traversal of at most ``sample_size`` of them."""
        with Scratch(vectors.sparkSession) as scratch:
            valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
            valid_vectors, metrics = scratch.materialize_measured(
                valid_vectors, dimension="max(size(vector))"
            )
            sample_ids = (
                valid_vectors.select("id")
                .orderBy(F.xxhash64("id"), "id")
                .limit(sample_size)
            )
            sample = (
                valid_vectors.join(F.broadcast(sample_ids), "id")
                .toArrow()
                .sort_by("id")
            )
            pivots = _farthest_first(
                _to_padded_matrix(sample["vector"], metrics["dimension"] or 0), n_pivots
            )
            table, metrics = materialize_measured(
                _with_distances(valid_vectors, pivots)
            )
        return cls(pivots, table, metrics["rows"])

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        exclude_same_id: bool = False,
        block_rows: int = 8_192,
        id_col: str = "vec_id",
        vector_col: str = "vector",
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring matches per query, as ``query_id, rank, vec_id, score``.

        Ranks start at 1, and ties are broken by ascending id. Results do not depend on ``block_rows``.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        query_table, metrics = materialize_measured(
            _with_distances(
                _select_valid_vectors(queries, id_col, vector_col), self.pivots
            )
        )
        n_query_blocks, n_candidate_blocks = (
            max(1, -(-n // block_rows)) for n in (metrics["rows"], self.size)
        )
        dimension = self.pivots.shape[1]

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_block_col: str,
            n_other_blocks: int,
        ):
            block_columns = {
                block_col: F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"),
                other_block_col: F.explode(
                    F.sequence(F.lit(0), F.lit(n_other_blocks - 1))
                ),
            }
            return df.withColumns(block_columns).groupBy(
                "query_block", "candidate_block"
            )

        def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            if len(tile_queries) and len(candidates):
                candidate_block = Block.of(candidates, dimension)
                query_block = Block.of(tile_queries, dimension)
                for query_id, query, distances in zip(
                    query_block.ids, query_block.vectors, query_block.distances.T
                ):
                    ids, scores, _ = candidate_block.best(
                        query, distances, k, query_id if exclude_same_id else None
                    )
                    results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
            return pa.table(
                dict(zip(("query_id", "vec_id", "score"), np.hstack(results)))
            )

        hits = (
            group_by_tile(
                query_table,
                "query_block",
                n_query_blocks,
                "candidate_block",
                n_candidate_blocks,
            )
            .cogroup(
                group_by_tile(
                    self.table,
                    "candidate_block",
                    n_candidate_blocks,
                    "query_block",
                    n_query_blocks,
                )
            )
            .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            F.col("rank") <= k
        )


@dataclass(frozen=True)
class Block:
    """An in-memory block of pivot table rows. ``distances`` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> "Block":
        """Build a block from a non-empty Arrow table."""
        vectors = _to_padded_matrix(table["vector"], dimension)
        distances = (
            pc.list_flatten(table["distances"]).to_numpy().reshape(len(table), -1)
        )
        return cls(
            table["id"].to_numpy(),
            vectors,
            _squared_norms(vectors),
            np.ascontiguousarray(distances.T),
        )

    def best(
        self,
        query: np.ndarray,
        query_distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of a query's top-k matches, and the number of candidates evaluated."""
        lower_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(self.distances, query_distances):
            np.maximum(
                lower_bounds,
                np.abs(candidate_distances - query_distance),
                out=lower_bounds,
            )
        sum_sq = self.squares + query @ query
        # The tolerance far exceeds any rounding error in the distances, so the upper bound on the score always holds.
        upper_bounds = (sum_sq - lower_bounds * lower_bounds) / 2 + 1e-9 * (
            sum_sq + query_distances.max() ** 2
        )
        order = np.argsort(-upper_bounds)
        if excluded_id is not None:
            order = order[self.ids[order] != excluded_id]

        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_evaluated, batch_size = 0, k
        while len(batch := order[n_evaluated : n_evaluated + batch_size]):
            cutoff = scores[-1] if len(scores) == k else np.iinfo(np.int64).min
            # A candidate whose upper bound equals the k-th score could still win the tie-break on id.
            if not len(batch := batch[upper_bounds[batch] >= cutoff]):
                break
            new_scores = self.vectors[batch] @ query
            ids = np.append(ids, self.ids[batch[new_scores >= cutoff]])
            scores = np.append(scores, new_scores[new_scores >= cutoff])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            n_evaluated = n_evaluated + len(batch)
            batch_size = 2 * batch_size
        return ids, scores, n_evaluated


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot. Only the final square root is inexact."""
    return np.sqrt(
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * (vectors @ pivots.T)
    )


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    if vectors.schema[vector_col].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_col} must hold integers; see quantise.")
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    return deduplicate_by_id(df, "id", "vector").filter(
        F.forall("vector", lambda component: component.isNotNull())
    )


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(
                _to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
            )
            offsets = np.arange(len(batch) + 1) * len(pivots)
            yield batch.append_column(
                "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
            )

    return df.mapInArrow(append_distances, _INDEX_SCHEMA)


def _farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the vector farthest from its nearest pivot."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_distances = pivot_distances(sample, pivots)[:, 0]
    while len(pivots) < n_pivots and min_distances.any():
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, pivots[-1:])[:, 0]
        )
    return pivots


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dimension``.

    Truncation does not affect scores, since components beyond the index dimension would be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    if np.square(vectors, dtype=np.float64).sum(axis=1).max(initial=0) >= 2**60:
        raise ValueError(
            "A vector is too large for exact 64-bit scores; quantise with a smaller scale."
        )
    return np.einsum("ij,ij->i", vectors, vectors)
