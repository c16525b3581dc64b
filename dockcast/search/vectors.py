"""Executor-side vector utilities for converting between Arrow batches and NumPy matrices.

An ``embedding`` column uses one of three formats:

* dense, an array of floats of any length and scale;
* sparse, a map from term to weight, already L2-normalized;
* compact, the quantized bytes produced by :func:`pack`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_BITS = 9
_MAX_CODE = 2 ** (CODE_BITS - 1) - 1
_BIT_VALUES = 1 << np.arange(CODE_BITS, dtype=np.int16)


def normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def unit_rows(embeddings: pa.Array) -> np.ndarray:
    """Convert one or more dense or compact vectors to a float64 matrix with L2-normalized rows."""
    if pa.types.is_nested(embeddings.type):
        values = embeddings.flatten().to_numpy()
    else:
        packed = np.frombuffer(b"".join(embeddings.to_pylist()), np.uint8).reshape(
            len(embeddings), -1
        )
        bits = np.unpackbits(
            packed, axis=1, count=packed.shape[1] * 8 // CODE_BITS * CODE_BITS
        )
        values = bits.reshape(-1, CODE_BITS) @ _BIT_VALUES - _MAX_CODE
    return normalize(values.reshape(len(embeddings), -1).astype(np.float64))


def pack(embeddings: pa.Array) -> pa.Array:
    """Quantize dense vectors to nine bits per element, scaling each by its maximum absolute value.

    A 64-dimensional vector takes 72 bytes, with a cosine error of at most ``sqrt(63) / 510``, about 0.016.
    """
    rows = unit_rows(embeddings)
    codes = np.rint(rows / np.abs(rows).max(axis=1, keepdims=True) * _MAX_CODE).astype(
        np.int16
    )
    bits = ((codes + _MAX_CODE)[:, :, None] & _BIT_VALUES) != 0
    return pa.array(
        [row.tobytes() for row in np.packbits(bits.reshape(len(rows), -1), axis=1)],
        pa.binary(),
    )


def dense_array(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where ``missing`` is true."""
    present = np.ones(len(matrix), bool) if missing is None else ~missing
    offsets = np.concatenate([[0], np.cumsum(present)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix[present].ravel(), mask=pa.array(~present)
    )


def sparse_entries(embeddings: pa.MapArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return sparse vectors in coordinate (COO) form: row indices, terms and weights."""
    offsets = embeddings.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(embeddings)), np.diff(offsets))
    return rows, embeddings.keys[entry_slice], embeddings.items[entry_slice].to_numpy()


def positions_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


class QueryMatrix:
    """A matrix of query vectors for computing cosine similarities to a document batch in one matrix product.

    Sparse vectors are projected onto the query terms, since no other term contributes to the dot product.
    """

    def __init__(self, embeddings: pa.Array) -> None:
        self._terms = (
            pc.unique(sparse_entries(embeddings)[1])
            if pa.types.is_map(embeddings.type)
            else None
        )
        self.width = (
            unit_rows(embeddings[:1]).shape[1]
            if self._terms is None
            else len(self._terms)
        )
        self._embeddings = embeddings
        self._rows = None

    def cosines(self, embeddings: pa.Array) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per query and one column per document."""
        if self._rows is None:
            self._rows = self._as_rows(self._embeddings)
        return self._rows @ self._as_rows(embeddings).T

    def _as_rows(self, embeddings: pa.Array) -> np.ndarray:
        if self._terms is None:
            return unit_rows(embeddings)
        rows, terms, weights = sparse_entries(embeddings)
        columns = positions_in(terms, self._terms)
        is_query_term = columns >= 0
        matrix = np.zeros((len(embeddings), self.width))
        matrix[rows[is_query_term], columns[is_query_term]] = weights[is_query_term]
        return matrix


def to_millionths(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to whole millionths in place, rounding half away from zero.

    The scale factor is slightly above 1e6, so exact halves round consistently regardless of summation order.
    """
    cosines *= 1e6 + 1e-7
    return np.rint(cosines, out=cosines)
