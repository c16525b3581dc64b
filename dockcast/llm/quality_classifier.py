"""Document quality classifier using attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. The model learns which passages to attend to, so a
low-quality section of a long text is not averaged out. It is fitted on a bounded sample, and then scores every
passage of every document in one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm import attention
from dockcast.llm.frames import sample_labelled, temp_column_name
from dockcast.llm.passages import N_FEATURES, encode_passages
from dockcast.llm.words import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    split_batches,
    slice_texts,
)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores whole texts from 0 to 1, where a higher score means label 1 is more likely.

    A text that is null or has no words is scored as one empty passage. Scores depend only on the text, so duplicate
    rows and rows with a null id are preserved, and identical texts get identical scores.
    """

    weights: attention.Weights
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 4_000,
        max_passages: int = 128,
        passage_words: int = 64,
        training: attention.TrainingConfig = attention.TrainingConfig(),
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "label",
    ) -> "QualityClassifier":
        """Train on documents labelled 0 or 1 in ``labels``. Other labels, including null, are ignored.

        The sample has at most ``max_documents`` documents. Each contributes at most ``max_passages`` evenly spaced
        passages. If there are no labelled documents, every score is 0.5, so nothing is rejected by default.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                features, bag_sizes = encode_passages(batch["text"], passage_words)
                bags = np.split(features, sizes_to_offsets(bag_sizes)[1:-1])
                subsampled_bags = [
                    bag[:: -(-len(bag) // max_passages)].tobytes() for bag in bags
                ]
                yield batch.select(["doc_id", "label"]).append_column(
                    "bag", pa.array(subsampled_bags, pa.binary())
                )

        sample = sample_labelled(
            documents, labels, max_documents, seed, id_col, text_col, label_col
        )
        schema = sample.select("doc_id", "label", F.lit(b"").alias("bag")).schema
        rows = sorted(
            sample.mapInArrow(encode_batches, schema).collect(),
            key=lambda row: row.doc_id,
        )
        bags = [
            np.frombuffer(row.bag, np.float32).reshape(-1, N_FEATURES) for row in rows
        ]
        bag_labels = np.array([row.label for row in rows])
        return cls(
            attention.fit(bags, bag_labels, N_FEATURES, training, seed), passage_words
        )

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``score``, ``n_passages`` and ``key_passage`` columns.

        ``key_passage`` is the zero-based index of the passage with the highest attention weight (the first, on ties).
        """
        temp_col = temp_column_name()
        scored = documents.withColumn(temp_col, self._judgement(documents, text_col))
        fields = scored.schema[temp_col].dataType.names
        return scored.withColumns(
            {field: F.col(temp_col)[field] for field in fields}
        ).drop(temp_col)

    def keep(
        self, documents: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        return documents.filter(
            self._judgement(documents, text_col)["score"] >= min_score
        )

    def _judgement(self, documents: DataFrame, text_col: str) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(texts[span]) for span in slice_texts(texts)]
            )

        limit_arrow_batch_size(documents.sparkSession)
        return F.arrow_udf(
            score_batch, "score double, n_passages long, key_passage long"
        )(text_col)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = encode_passages(texts, self.passage_words)
        result = attention.forward(self.weights, features, bag_sizes)
        bag_starts = sizes_to_offsets(bag_sizes)[:-1]
        attention_order = np.lexsort(
            (-result.attention, np.repeat(bag_starts, bag_sizes))
        )
        columns = [result.scores, bag_sizes, attention_order[bag_starts] - bag_starts]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "key_passage"]
        )
