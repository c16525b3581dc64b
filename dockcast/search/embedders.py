"""Embedders that convert a text column to a vector column, one Arrow batch at a time."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.search.vectors import QueryMatrix, dense_array, normalize, to_millionths

Encoder = Callable[[pa.Array], pa.Array]
EmbeddingModel = Callable[[list[str]], Sequence[Sequence[float]]]

TOKEN = re.compile(r"[^\W_]+")

# Maps ASCII punctuation and control characters to spaces and leaves all other UTF-8 bytes unchanged.
_BLANK_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Counting words uses many times more memory than the input text, so large batches are processed in chunks of this size.
_CHUNK_BYTES = 4 * 2**20


class Embedder(ABC):
    """Base class for text embedders. Vectors are comparable only if ``name`` and ``dimension`` match."""

    name: str
    dimension: int
    vector_type = "array<float>"

    @abstractmethod
    def encoder(self) -> Encoder:
        """Create a function that maps each text to a unit vector, or null if it has none. Called once per task."""

    def embed(self, text: Column | str) -> Column:
        """Return a column with the embedding of each text."""

        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.encoder(), batches)

        return _apply_udf_once(embed_batches, self.vector_type, text)

    def similarity(self, text: Column | str, query: str) -> Column:
        """Return each text's cosine similarity to the query, to six decimal places, without keeping the vectors."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            query_vector = encode(pa.array([query])).drop_null()
            for vectors in map(encode, batches):
                is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & (
                    len(query_vector) > 0
                )
                scaled_scores = np.zeros(len(vectors))
                if is_valid.any():
                    scaled_scores[is_valid] = to_millionths(
                        QueryMatrix(query_vector).cosines(vectors.drop_null())
                    )[0]
                yield pa.array(scaled_scores / 1e6, mask=~is_valid)

        return _apply_udf_once(score_batches, "double", text)


@dataclass(frozen=True)
class WordEmbedder(Embedder):
    """Default embedder, which applies feature hashing to word counts (Weinberger et al., 2009).

    Tokens are lowercased runs of Unicode letters and numbers. A token's hash slot is the first twelve hex digits
    of its MD5 modulo the dimension. No model is required, and matching is lexical rather than semantic. Vectors
    are sparse maps from slot to weight, sorted by ascending slot.
    """

    dimension: int = 1024
    name = "hashed-words"
    vector_type = "map<int, double>"

    def tokens(self, word: str) -> list[str]:
        """Split a word into the lowercase tokens to count."""
        return TOKEN.findall(word.lower())

    def encoder(self) -> Encoder:
        @lru_cache(maxsize=200_000)
        def hash_to_slots(word: str) -> list[int]:
            digests = (
                hashlib.md5(token.encode(), usedforsecurity=False)
                for token in self.tokens(word)
            )
            return [
                int(digest.hexdigest()[:12], 16) % self.dimension for digest in digests
            ]

        def encode(texts: pa.Array) -> pa.Array:
            # Process each distinct word in Python only once per batch, and count its occurrences in NumPy.
            words = _split_at_ascii_separators(texts)
            dict_encoded = words.flatten().dictionary_encode()
            slots = pa.array(
                map(hash_to_slots, dict_encoded.dictionary.to_pylist()),
                pa.list_(pa.int32()),
            )
            slots = slots.take(dict_encoded.indices)
            rows = pc.list_parent_indices(words).to_numpy()[
                pc.list_parent_indices(slots).to_numpy()
            ]
            return self._unit_counts(rows, slots.flatten().to_numpy(), len(texts))

        return lambda texts: pa.concat_arrays(
            [encode(chunk) for chunk in _iter_text_chunks(texts)]
        )

    def _unit_counts(
        self, rows: np.ndarray, slots: np.ndarray, n_texts: int
    ) -> pa.Array:
        flat_indices, counts = np.unique(
            rows * self.dimension + slots, return_counts=True
        )
        rows, slots = np.divmod(flat_indices, self.dimension)
        norms = np.sqrt(np.bincount(rows, counts * counts, n_texts))
        offsets = np.searchsorted(rows, np.arange(n_texts + 1)).astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets,
            slots.astype(np.int32),
            counts / norms[rows],
            mask=pa.array(norms == 0),
        )


@dataclass(frozen=True)
class ModelEmbedder(Embedder):
    """Embedder backed by a user-supplied model.

    ``load`` runs once per task and returns a function that maps a list of texts to their vectors. That function
    receives at most ``batch_size`` untruncated texts per call. Blank texts are skipped and each batch is deduplicated.
    """

    name: str
    dimension: int
    load: Callable[[], EmbeddingModel]
    batch_size: int = 256

    def encoder(self) -> Encoder:
        model = self.load()

        def encode(texts: pa.Array) -> pa.Array:
            dict_encoded = texts.dictionary_encode()
            unique_texts = dict_encoded.dictionary.to_pylist()
            nonblank_indices = [
                i for i, text in enumerate(unique_texts) if text.strip()
            ]
            matrix = np.zeros((len(unique_texts), self.dimension))
            for start in range(0, len(nonblank_indices), self.batch_size):
                indices = nonblank_indices[start : start + self.batch_size]
                matrix[indices] = self._checked(
                    model([unique_texts[i] for i in indices]), len(indices)
                )
            return to_unit_vectors(matrix).take(dict_encoded.indices)

        return encode

    def _checked(self, vectors: Sequence[Sequence[float]], n_texts: int) -> np.ndarray:
        matrix = np.asarray(vectors, np.float64)
        if matrix.shape != (n_texts, self.dimension) or not np.isfinite(matrix).all():
            raise ValueError(
                f"{self.name} must return {self.dimension} finite numbers for each text."
            )
        return matrix


def to_unit_vectors(matrix: np.ndarray) -> pa.Array:
    """Normalize matrix rows to single-precision unit vectors. All-zero rows become null."""
    return dense_array(
        normalize(matrix).astype(np.float32), missing=~matrix.any(axis=1)
    )


def _apply_udf_once(function: Callable, result_type: str, text: Column | str) -> Column:
    # Mark as nondeterministic, or Spark duplicates the UDF in filters on its result and embeds every text twice.
    udf = F.arrow_udf(function, result_type).asNondeterministic()
    # Spark tolerates invalid UTF-8 in a string, but it would fail the task in Python.
    return udf(F.make_valid_utf8(text))


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split the array into consecutive chunks of whole texts, each with its own buffer."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _CHUNK_BYTES
    return map(
        texts.take,
        np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk_ids)) + 1),
    )


def _split_at_ascii_separators(texts: pa.Array) -> pa.Array:
    validity, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(
        data.to_pybytes().translate(_BLANK_SEPARATORS) if data else b""
    )
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type,
            len(texts),
            [validity, offsets, cleaned_data],
            offset=texts.offset,
        )
    )
