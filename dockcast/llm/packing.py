"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

The whole corpus is treated as one bin-packing problem. It is solved on the histogram of chunk lengths, whose size is
bounded by the sequence capacity. Chunks are then assigned to slots by their rank among chunks of equal length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.bin_packing import BinGroup, pack_histogram
from dockcast.llm.frames import temp_column_name
from dockcast.llm.tokenizer import TokenEncoder
from dockcast.llm.words import split_batches
from dockcast.operators.skew import running_sum, with_scans
from dockcast.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per chunk, with columns ``doc_id, piece, start, length, ids``.

    A document longer than ``capacity`` is split into chunks of that length; the last chunk may be shorter.
    ``start`` is the chunk's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text yields one chunk containing only the end token. Every row is treated as a document, even if
    its id is null or it is a duplicate, as in a multi-epoch mix. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1.")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.load()
        for batch in split_batches(batches):
            row_indices, starts, chunks = zip(
                *(
                    (row_index, start, ids[start : start + capacity])
                    for row_index, ids in enumerate(encode(batch["text"]))
                    for start in range(0, len(ids), capacity)
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                    "piece": pa.array(np.array(starts) // capacity, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(map(len, chunks), pa.int64()),
                    "ids": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
                }
            )

    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id, piece, length``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned in a seeded random
    order, so the result is deterministic and duplicate chunks are placed independently of each other. Rows whose
    length is null or below 1 are dropped. Raises ``ValueError`` if a length exceeds ``capacity``.
    """
    row_id_col = temp_column_name()
    with_row_ids = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    non_empty = materialize(with_row_ids.filter(F.col("length") > 0))
    histogram = dict(
        non_empty.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}."
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(pack_histogram(histogram, capacity))
    )

    keys = non_empty.select(
        F.col(row_id_col).alias("row"),
        "length",
        F.xxhash64(F.lit(seed), "doc_id", "piece").alias("key"),
    )
    occurrences = with_scans(keys, ["key", "length"], ["row"], repeat=running_sum("1"))
    sort_keys = materialize(
        occurrences.selectExpr("row", "length", "xxhash64(key, repeat) AS draw")
    )
    assignments = (
        with_scans(sort_keys, ["length"], ["draw", "row"], rank=running_sum("1"))
        .join(F.broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            f"row AS {row_id_col}",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return non_empty.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: unpadded ``ids``, ``n_tokens``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map the rank ranges of each chunk length to ranges of bins. The capacity bounds the number of rows."""
    n_assigned: Counter[int] = Counter()
    rows, first_sequence = [], 0
    for group in plan:
        offset = 0
        for length, copies in group.content:
            rows.append(
                (
                    length,
                    n_assigned[length] + 1,
                    n_assigned[length] + group.number * copies,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += group.number * copies
            offset += copies * length
        first_sequence += group.number
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
