"""Distributed matrix aggregation, used in each iteration of k-means and embedder training."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.search.vectors import dense_array


def sum_matrix(
    df: DataFrame,
    shape: tuple[int, int],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate every batch of ``df`` into a matrix of the given shape using ``add_batch``, and return the total.

    Each task computes a partial sum and emits its nonzero rows, which are then shuffled and summed by row index.
    The result collected to the driver is bounded by the matrix size, regardless of the input size.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape)
        for batch in batches:
            add_batch(matrix, batch)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            {"position": nonzero_rows, "sums": dense_array(matrix[nonzero_rows])}
        )

    sum_exprs = ", ".join(f"sum(sums[{column}])" for column in range(shape[1]))
    rows = (
        df.mapInArrow(sum_partition, "position bigint, sums array<double>")
        .groupBy("position")
        .agg(F.expr(f"array({sum_exprs}) AS sums"))
        .toArrow()
    )
    total = np.zeros(shape)
    total[rows["position"].to_numpy()] = (
        rows["sums"].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
    )
    return total


def add_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``matrix`` in place at the given row indices. Duplicate indices accumulate."""
    for sums, values in zip(matrix.T, rows.T):
        sums += np.bincount(indices, values, len(matrix))


def add_product(
    total: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Add the product of a sparse matrix in COO format and a dense matrix to ``total`` in place."""
    for sums, values in zip(total.T, np.ascontiguousarray(dense.T)):
        sums += np.bincount(rows, values[columns] * weights, len(total))
