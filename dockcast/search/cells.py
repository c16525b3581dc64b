"""Cluster similar vectors into cells with spherical k-means (Dhillon and Modha, 2001).

Each iteration multiplies the vectors by the centroids once, in batches, and sums the vectors per cell. Initial
centroids are selected by hash, so the clustering does not depend on how the vectors are partitioned.
"""

from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.arrays import pushdown_barrier, let
from dockcast.functions.draws import uniform_fraction
from dockcast.search.matrices import add_rows, sum_matrix
from dockcast.search.vectors import normalize, unit_rows
from dockcast.session import Scratch, materialize, materialize_measured

# Maximum number of elements in the broadcast centroid matrix (256 MB). Exceeding it raises an error.
MAX_CENTRE_ELEMENTS = 2**25

_MAX_MATRIX_ELEMENTS = 2**18
# With fewer rows, reading the centroids would dominate the cost of the matrix multiplication.
_MIN_ROWS = 16


class TrainingSet(NamedTuple):
    """Valid vectors, evenly partitioned and materialized for one scan per iteration, with their count and dimension."""

    vectors: DataFrame
    size: int
    dimension: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "TrainingSet":
        materialized, metrics = materialize_measured(
            vectors.repartition("id"), dimension="max(size(embedding))"
        )
        return cls(materialized, metrics["rows"], metrics["dimension"])


class CellStats(NamedTuple):
    """The sum and count of the unit vectors in each cell."""

    sums: np.ndarray
    sizes: np.ndarray


class Centres:
    """Broadcast cell centroids. Each vector is assigned to the centroid with the highest cosine similarity."""

    def __init__(self, spark: SparkSession, directions: np.ndarray) -> None:
        self.count, self.dimension = directions.shape
        self._shared = spark.sparkContext.broadcast(_quantize(normalize(directions)))

    @property
    def directions(self) -> np.ndarray:
        return self._shared.value

    def moved_to(self, sums: np.ndarray, spark: SparkSession) -> "Centres":
        """Return the cell means as new centroids and unpersist the old broadcast. Empty cells keep their centroid."""
        self._shared.unpersist()
        return Centres(
            spark, np.where(sums.any(axis=1, keepdims=True), sums, self.directions)
        )

    def cosines(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per unit vector and one column per cell."""
        return _quantize(vectors) @ self.directions.T

    def slices(self, n_vectors: int) -> list[slice]:
        """Split a batch into chunks that keep the :meth:`cosines` matrix small. More cells mean smaller chunks."""
        step = max(_MIN_ROWS, _MAX_MATRIX_ELEMENTS // self.count)
        return [slice(start, start + step) for start in range(0, n_vectors, step)]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each unit vector."""
        return np.concatenate(
            [
                self.cosines(vectors[chunk]).argmax(axis=1)
                for chunk in self.slices(len(vectors))
            ]
        )

    def cell_of(self, embedding: str = "embedding") -> Column:
        """Return a column that assigns each embedding to its nearest cell."""

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(self.nearest(unit_rows(embeddings)), pa.int32())

        # Mark as nondeterministic so Spark does not duplicate the UDF in filters inferred from downstream joins.
        return F.arrow_udf(assign_cells, "int").asNondeterministic()(embedding)


def train_coarse_centroids(
    training: TrainingSet, count: int, passes: int = 2
) -> Centres:
    """Train up to ``count`` centroids for a fixed number of iterations. Requires at least one vector."""
    centres = _seeds(training, count)
    for _ in range(passes):
        stats = _compute_cell_stats(training.vectors.select("embedding"), centres)
        centres = centres.moved_to(stats.sums, training.vectors.sparkSession)
    return centres


def cluster_until_converged(
    training: TrainingSet, count: int, tolerance: float = 0.04, max_passes: int = 50
) -> tuple[DataFrame, CellStats]:
    """Assign each vector a ``cell`` in ``[0, count)`` and return the vectors with per-cell statistics.

    Requires at least one vector. Training converges when the fraction of vectors closer to another cell's mean than
    to their own is at most ``tolerance``. Raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    spark = training.vectors.sparkSession
    centres = train_coarse_centroids(training, count)
    with ExitStack() as stack:
        assigned = stack.enter_context(Scratch(spark)).materialize(
            training.vectors.withColumn("cell", centres.cell_of())
        )
        for _ in range(max_passes):
            stats = _compute_cell_stats(assigned.select("embedding", "cell"), centres)
            centres = centres.moved_to(stats.sums, spark)
            # Release the previous iteration's materialized data as soon as the new assignments are written.
            with stack.pop_all():
                reassigned = assigned.withColumn("old_cell", F.col("cell")).withColumn(
                    "cell", centres.cell_of()
                )
                scratch = stack.enter_context(Scratch(spark))
                assigned, metrics = scratch.materialize_measured(
                    reassigned, moved="count_if(cell != old_cell)"
                )
            if metrics["moved"] <= tolerance * training.size:
                return (
                    materialize(
                        assigned.selectExpr(
                            *training.vectors.columns, "old_cell AS cell"
                        )
                    ),
                    stats,
                )
    raise RuntimeError(
        f"The cells have not settled in {max_passes} passes. Raise max_passes or the tolerance."
    )


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-24 so that dot products are exact and equal vectors always get the same cell."""
    return np.rint(unit_vectors * 2**24) / 2**24


def _seeds(training: TrainingSet, count: int) -> Centres:
    """Initialize centroids from the distinct directions with the lowest hashes, so duplicate vectors count once."""
    if count * training.dimension > MAX_CENTRE_ELEMENTS:
        raise ValueError(
            f"{count} centres of {training.dimension} dimensions are too many to broadcast."
        )
    scale = "32767D / greatest(array_max(embedding), -array_min(embedding))"
    direction = let(
        "scale",
        scale,
        "transform(embedding, element -> smallint(rint(element * scale)))",
    )
    candidates = training.vectors.selectExpr(
        f"{pushdown_barrier(direction)} AS direction"
    )
    candidates = candidates.withColumn("draw", uniform_fraction(0, "seed", "direction"))
    # Shuffle and sort only the rows below a sampling threshold. Raise it if too few remain after deduplication.
    threshold = 4 * count / training.size
    while True:
        sample = (
            candidates.filter(f"draw < {threshold}D")
            .distinct()
            .orderBy("draw")
            .limit(count)
            .toArrow()
        )
        if len(sample) == count or threshold >= 1:
            return Centres(
                candidates.sparkSession, unit_rows(sample["direction"].combine_chunks())
            )
        threshold *= 16


def _compute_cell_stats(vectors: DataFrame, centres: Centres) -> CellStats:
    """Sum and count the vectors by ``cell``, or by nearest centroid if that column is missing."""

    def add_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = unit_rows(batch["embedding"])
        cells = (
            batch["cell"].to_numpy()
            if "cell" in batch.schema.names
            else centres.nearest(rows)
        )
        add_rows(totals, cells, np.column_stack([rows, np.ones(len(rows))]))

    totals = sum_matrix(vectors, (centres.count, centres.dimension + 1), add_batch)
    return CellStats(totals[:, :-1], totals[:, -1].astype(np.int64))
