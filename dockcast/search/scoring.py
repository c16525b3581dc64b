"""Per-task scoring that maintains a running top-k of documents for each request.

Requests have ``query_id``, ``k``, ``embedding`` and any of the filter columns, which are null when unset.
Documents have ``id``, ``embedding`` and the same metadata columns. Scores are computed in a matrix of bounded
size; only top-k request-document pairs are materialized as rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockcast.schemas import FILTER_COLUMNS, HIT_COLUMNS
from dockcast.search.vectors import QueryMatrix, positions_in, to_millionths

_MAX_MATRIX_ELEMENTS = 2**21
_REQUESTS_PER_MATRIX = 512
_MAX_BUFFER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Scoring:
    """Scoring options: the document ``columns`` to return and whether hits need a positive cosine similarity."""

    columns: Sequence[str] = ("id",)
    positive_only: bool = False

    def best(
        self, requests: pa.Table, documents: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a superset of each request's top-k hits, with ``query_id``, ``k``, ``score`` and the hit columns."""
        blocks = list(_iter_request_blocks(requests))
        buffer: list[pa.RecordBatch] = []
        for batch in documents:
            sorted_batch = batch.sort_by("id")
            for block, matrix in blocks:
                step = max(1, _MAX_MATRIX_ELEMENTS // max(block.num_rows, matrix.width))
                buffer += (
                    self._best_of(block, matrix, sorted_batch.slice(offset, step))
                    for offset in range(0, len(sorted_batch), step)
                )
            buffer = _merge_top_k(buffer)
            if sum(hits.nbytes for hits in buffer) > _MAX_BUFFER_BYTES:
                yield from buffer
                buffer = []
        yield from buffer

    def _best_of(
        self, requests: pa.RecordBatch, matrix: QueryMatrix, documents: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return each request's top-k hits. ``documents`` must be sorted by id."""
        n_documents = len(documents)
        scores = matrix.cosines(documents["embedding"])
        if self.positive_only:
            scores[scores <= 0] = -np.inf
        for name in FILTER_COLUMNS.keys() & requests.column_names:
            _exclude_mismatches(scores, requests[name], documents[name])
        # Break ties in favour of the lower id. The penalty is under half a millionth, so it only affects equal scores.
        scores = to_millionths(scores)
        scores -= np.arange(n_documents) / (4 * n_documents)

        effective_k = np.minimum(requests["k"].to_numpy(), n_documents)
        thresholds = np.empty(len(requests))
        for k in np.unique(effective_k):
            thresholds[effective_k == k] = np.partition(
                scores[effective_k == k], -k, axis=1
            )[:, -k]
        rows, columns = np.nonzero(
            scores >= np.maximum(thresholds, np.finfo(float).min)[:, None]
        )
        return pa.record_batch(
            {
                "query_id": requests["query_id"].take(rows),
                "k": requests["k"].take(rows),
                "score": np.rint(scores[rows, columns]).astype(np.int64) / 1e6,
                **{name: documents[name].take(columns) for name in self.columns},
            }
        )


FULL_HIT_SCORING = Scoring(HIT_COLUMNS)


def _iter_request_blocks(
    requests: pa.Table,
) -> Iterator[tuple[pa.RecordBatch, QueryMatrix]]:
    """Yield request blocks with their query matrices, halving a block if long questions make its matrix too large."""
    pending = requests.combine_chunks().to_batches(_REQUESTS_PER_MATRIX)
    while pending:
        block = pending.pop()
        if not len(block):
            continue
        matrix = QueryMatrix(block["embedding"])
        if len(block) > 1 and len(block) * matrix.width > _MAX_MATRIX_ELEMENTS:
            pending += [block[: len(block) // 2], block[len(block) // 2 :]]
        else:
            yield block, matrix


def _exclude_mismatches(
    scores: np.ndarray, filter_values: pa.Array, document_values: pa.Array
) -> None:
    distinct_values = pc.unique(filter_values.drop_null())
    if len(distinct_values):
        filter_codes = positions_in(filter_values, distinct_values)
        filtered_rows = np.flatnonzero(filter_codes >= 0)
        matches = filter_codes[filtered_rows, None] == positions_in(
            document_values, distinct_values
        )
        scores[filtered_rows] = np.where(matches, scores[filtered_rows], -np.inf)


def _merge_top_k(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Merge partial results, keeping the top-k hits for each request."""
    if len(batches) < 2:
        return batches
    hits = pa.Table.from_batches(batches)
    order = pc.sort_indices(
        hits, [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    query_ids = hits["query_id"].take(order).to_numpy()
    ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
    return hits.take(
        order.filter(ranks < hits["k"].take(order).to_numpy())
    ).to_batches()
