"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.session import materialize_measured

# Maximum number of 64-bit ids to broadcast; the resulting hash table takes about 50 MB.
BROADCAST_IDS = 1_000_000


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    The struct is passed through ``explode_outer`` so that downstream filters reuse its value instead of recomputing it.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def filter_by_ids(
    df: DataFrame, id_col: str, ids: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose id is in the single-column DataFrame ``ids``, or drop them if ``keep=False``.

    The ids are counted first. Up to ``BROADCAST_IDS`` ids use a broadcast join; larger sets use a shuffle join.
    """
    materialized_ids, metrics = materialize_measured(ids.toDF("id"))
    lookup_df = (
        F.broadcast(materialized_ids)
        if metrics["rows"] <= BROADCAST_IDS
        else materialized_ids
    )
    return df.join(
        lookup_df, df[id_col] == lookup_df["id"], "left_semi" if keep else "left_anti"
    )


def deduplicate_by_id(df: DataFrame, id_col: str, *order: str) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``order`` values.

    Only the ids are shuffled to detect duplicates, so a table without duplicates avoids a full shuffle.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    id_counts = non_null_df.groupBy(F.col(id_col).alias("id")).count()
    duplicate_ids, metrics = materialize_measured(
        id_counts.filter("count > 1").select("id")
    )
    if not metrics["rows"]:
        return non_null_df
    max_row = F.max_by(F.struct("*"), F.struct(*order)).alias("row")
    deduplicated_df = (
        filter_by_ids(non_null_df, id_col, duplicate_ids)
        .groupBy(F.col(id_col).alias("id"))
        .agg(max_row)
    )
    return filter_by_ids(non_null_df, id_col, duplicate_ids, keep=False).union(
        deduplicated_df.select("row.*")
    )


def sample_texts(texts: DataFrame, among: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows of ``among``, which must be unique on ``doc_id``, and join ``text`` from ``texts``.

    Sampling uses only the ids and does not depend on partitioning.
    """
    sample_df = among.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(size)
    return (
        texts.join(F.broadcast(sample_df), "doc_id")
        .groupBy(*among.columns)
        .agg(F.max("text").alias("text"))
    )


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    size: int,
    seed: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``size`` labelled documents, returning the columns ``doc_id, label, text``.

    Labels other than 0 and 1 are ignored, and a document with both labels is labelled 0.
    """
    texts = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    valid_labels = (
        labels.select(
            F.col(id_col).alias("doc_id"),
            F.col(label_col).try_cast("double").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    return sample_texts(texts, valid_labels, size, seed)
