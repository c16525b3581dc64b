"""Split text into words on ASCII whitespace, consistently across SQL and Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text processing uses many times the input size in memory, so batches are sliced to about this many bytes.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            offsets = sizes_to_offsets(is_nonempty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    ngram_hashes = hashes.copy()
    for shift in range(1, width):
        shifted_hashes = np.roll(hashes, -shift)
        shifted_hashes[remaining_words <= shift] = 0
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
        ngram_hashes += shifted_hashes
    return ngram_hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices, each with a total size of at most ``limit`` excluding its first item."""
    if len(sizes):
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_indices.tolist(), len(sizes)])
        )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``SLICE_BYTES`` of text each, then release unused Arrow memory."""
    yield from slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy())
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices for the rest of the session, unless a byte limit is already configured.

    Each batch has several off-heap copies, which use hundreds of MB per task at Spark's default batch size.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 3 * SLICE_BYTES)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in slice_texts(batch["text"]))
