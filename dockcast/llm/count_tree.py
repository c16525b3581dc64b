"""An R-tree over the count vectors of sets (Zhang et al., 2020), with exact verification of candidate pairs.

A set's tokens are hashed into buckets, and its count vector holds the token count per bucket. In each bucket, two sets
share at most the smaller of their counts, so the sum of the minima is an upper bound on their overlap. The same sum
against the upper corner of a bounding box bounds the overlap with every set in the box.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_TOKEN_BUCKETS = 128
FAN_OUT = 8
LEAF_SIZE = 32


def count_vector(token_hashes: np.ndarray) -> np.ndarray:
    """Count a set's hashed tokens per bucket."""
    return np.bincount(
        token_hashes % N_TOKEN_BUCKETS, minlength=N_TOKEN_BUCKETS
    ).astype(np.int32)


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Return whether Jaccard similarity is at least ``threshold``, using integer arithmetic on arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class Node:
    """An R-tree node with its points, their bounding box and its children. Leaves have no children."""

    points: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: list["Node"]


class CountTree:
    """An R-tree over selected rows of a count vector matrix, bulk-loaded top-down."""

    def __init__(self, counts: np.ndarray, points: np.ndarray):
        self._counts = counts
        self._sizes = counts.sum(axis=1)
        self._root = self._load(points)

    def candidates(self, probes: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the (probe row, indexed row) pairs not pruned by the overlap bound, as a ``(2, n)`` index array."""
        return np.hstack(
            [np.empty((2, 0), np.int64), *self._descend(self._root, probes, threshold)]
        )

    def _load(self, points: np.ndarray) -> Node:
        counts = self._counts[points]
        sizes = self._sizes[points]
        children = []
        if len(points) > LEAF_SIZE:
            sorted_points = points[
                np.argsort(counts[:, np.ptp(counts, axis=0).argmax()], kind="stable")
            ]
            n_children = min(FAN_OUT, -(-len(points) // LEAF_SIZE))
            children = [
                self._load(child_points)
                for child_points in np.array_split(sorted_points, n_children)
            ]
        return Node(points, counts.max(axis=0), sizes.min(), sizes.max(), children)

    def _descend(
        self, node: Node, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[np.ndarray]:
        bound = np.minimum(
            np.minimum(self._counts[probes], node.upper).sum(axis=1), node.largest
        )
        probes = probes[
            meets_jaccard_threshold(
                threshold, bound, self._sizes[probes], np.maximum(bound, node.smallest)
            )
        ]
        if not len(probes):
            return
        for child in node.children:
            yield from self._descend(child, probes, threshold)
        if not node.children:
            pair_bounds = np.minimum(
                self._counts[probes, None], self._counts[node.points]
            ).sum(axis=2)
            rows, columns = np.nonzero(
                meets_jaccard_threshold(
                    threshold,
                    pair_bounds,
                    self._sizes[probes, None],
                    self._sizes[node.points],
                )
            )
            yield np.stack([probes[rows], node.points[columns]])


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection sizes of ``sets[left[i]]`` and ``sets[right[i]]``, which must be different rows."""
    sizes = np.zeros(len(left), np.int64)
    if not len(left):
        return sizes
    # Encode each set as a bitset, with one bit for every token that occurs in at least two sets.
    token_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(token_ids) > 1
    set_indices = pc.list_parent_indices(sets).to_numpy()[is_shared[token_ids]]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    width = int(is_shared.sum()) // 64 + 1
    bitsets = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitsets,
        set_indices * width + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    bitsets = bitsets.reshape(len(sets), width)
    batch_size = max(1, 2**18 // width)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return sizes
