"""Build packed training sequences from raw documents: two quality filters, deduplication, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the schema of ``docs``. Both filters are trained on the labelled documents in ``sf_dir`` rather than on
``docs``, because an earlier stage may have removed all negative examples.

Every stage handles texts of any length without truncation, returns empty output for empty input, and tolerates
extra columns.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from dockcast.llm.jaccard import JaccardJoin
from dockcast.llm.mixing import cycle_weights
from dockcast.llm.packing import pack
from dockcast.llm.quality_classifier import QualityClassifier
from dockcast.llm.quality_rules import QualityRules
from dockcast.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_MIX,
    SOURCE_WEIGHTS,
    read_table,
    tokenize_documents,
    training_labels,
)
from dockcast.session import Scratch, materialize


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that the quality classifier scores below 0.5.

    The score depends only on the text, so duplicate rows get the same result. Null text is treated as empty.
    """
    return QualityClassifier.fit(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    ).keep(docs)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short or too repetitive, or that a learned rule rejects.

    Null and empty texts count as too short. The rules depend only on the text, so duplicate rows get the same result.
    """
    return (
        QualityRules()
        .fit(read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir))
        .keep(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Null and empty texts never match and are kept. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled documents keep their id.

    A null source is treated as a separate source, null text counts as zero words, and duplicate rows are sampled
    the same number of times.
    """
    return SOURCE_MIX.apply(docs, cycle_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids``, ``sequence_id`` and ``offset``.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only the EOS token.
    """
    return pack(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage.

    Each intermediate result is released as soon as the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(Scratch(spark)).materialize(
                    stage(spark, docs, sf_dir)
                )
        return materialize(final_stage(spark, docs, sf_dir))
