"""Dense embedder trained on the document corpus using correspondence analysis (Greenacre, 1984).

Words that co-occur get similar vectors, and words that occur everywhere get vectors near zero, so a question can
match a document with no words in common. The leading components of the document-term matrix are computed by subspace
iteration (Halko et al., 2011). This takes a few scans, each of which aggregates a matrix whose size is bounded by
the settings rather than by the corpus size.

Each word is also counted as its stem, so its inflected forms share learned weights, even if unseen in training.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from dockcast.search.embedders import Embedder, Encoder, WordEmbedder, to_unit_vectors
from dockcast.search.matrices import add_product, sum_matrix
from dockcast.search.vectors import dense_array, sparse_entries
from dockcast.session import materialize_measured
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store

WORD_VECTORS = TableSpec(
    "word_vectors", {"slot": "int", "vector": "array<float>"}, ("slot",)
)

# Prefix length for truncation stemming, which needs no language-specific rules (McNamee et al., 2009).
STEM_LENGTH = 4
# Subspace iteration converges faster when it computes a few more components than are kept.
_OVERSAMPLING_DIMENSIONS = 8


class _WordStemEmbedder(WordEmbedder):
    def tokens(self, word: str) -> list[str]:
        tokens = super().tokens(word)
        return tokens + [
            f"{token[:STEM_LENGTH]}-" for token in tokens if not token.isdigit()
        ]


# Words and stems are hashed into a fixed number of slots, so the model size is independent of the vocabulary.
_WORD_STEM_EMBEDDER = _WordStemEmbedder(dimension=2**16)


@dataclass(frozen=True)
class LatentEmbedder(Embedder):
    """Embeds a text as the sum of the learned vectors of its distinct words and stems."""

    name: str
    dimension: int
    word_vectors: Broadcast

    @classmethod
    def load(cls, store: Store) -> "LatentEmbedder":
        """Load the most recently trained embedder from a store. Its name includes a hash of its vectors."""
        rows = store.table(WORD_VECTORS).read().toArrow()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy()
        matrix = np.zeros(
            (
                _WORD_STEM_EMBEDDER.dimension,
                len(vectors) // len(rows) if len(rows) else 1,
            ),
            np.float32,
        )
        matrix[rows["slot"].to_numpy()] = vectors.reshape(-1, matrix.shape[1])
        name = f"latent-{hashlib.sha256(matrix).hexdigest()[:12]}"
        return cls(name, matrix.shape[1], store.spark.sparkContext.broadcast(matrix))

    def encoder(self) -> Encoder:
        encode_words = _WORD_STEM_EMBEDDER.encoder()

        def encode(texts: pa.Array) -> pa.Array:
            rows, slots, _ = sparse_entries(encode_words(texts))
            sums = np.zeros((len(texts), self.dimension))
            add_product(
                sums,
                rows,
                slots.to_numpy(),
                np.ones(len(rows)),
                self.word_vectors.value,
            )
            return to_unit_vectors(sums)

        return encode


def train_embedder(
    store: Store,
    documents: DataFrame,
    dimension: int = 32,
    passes: int = 4,
    damping: float = 0.3,
    seed: int = 42,
) -> LatentEmbedder:
    """Train word vectors on the documents' ``text``, store them, and return an embedder that uses them.

    For n documents, each word's document frequency is smoothed by adding ``damping * sqrt(n)``, which prevents a rare
    name or number from getting its own component.
    """
    words = documents.select(_WORD_STEM_EMBEDDER.embed("text").alias("words")).filter(
        "words IS NOT NULL"
    )
    words, metrics = materialize_measured(words.hint("rebalance"))
    frequencies = (
        words.selectExpr("explode(map_keys(words)) AS slot")
        .groupBy("slot")
        .count()
        .toArrow()
        .sort_by("slot")
    )
    slots = frequencies["slot"].to_numpy()
    scale = (frequencies["count"].to_numpy() + damping * np.sqrt(metrics["rows"]))[
        :, None
    ] ** -0.5

    vectors = np.zeros((len(slots), dimension), np.float32)
    basis = np.random.default_rng(seed).standard_normal(
        (len(slots), dimension + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(passes if len(slots) else 0):
        product = scale * _multiply_cooccurrence(words, slots, scale * basis)
        basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
        # Drop the first component, which only captures word frequency.
        components = (scale * basis * singular_values)[:, 1 : dimension + 1]
        vectors[:, : components.shape[1]] = components
    rows = pa.table({"slot": slots, "vector": dense_array(vectors)})
    store.table(WORD_VECTORS).replace(store.spark.createDataFrame(rows))
    return LatentEmbedder.load(store)


def _multiply_cooccurrence(
    words: DataFrame, slots: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix``, where A is the binary document-term matrix with L2-normalized rows.

    ``matrix`` has one row per used slot.
    """
    operands_broadcast = words.sparkSession.sparkContext.broadcast((slots, matrix))

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        used_slots, factor = operands_broadcast.value
        rows, batch_slots, _ = sparse_entries(batch["words"])
        columns = np.searchsorted(used_slots, batch_slots.to_numpy())
        weights = np.bincount(rows)[rows] ** -0.5
        projected = np.zeros((len(batch), factor.shape[1]))
        add_product(projected, rows, columns, weights, factor)
        add_product(total, columns, rows, weights, projected)

    return sum_matrix(words, matrix.shape, add_batch)
