"""Predefined streaming queries over the input tables in ``data_dir``.

Each starts in a fresh workspace, processes all available data, and returns its target table.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from dockcast.plans.incremental import (
    NETWORK_BANDS,
    update_knowledge_base,
    update_network_bands,
)
from dockcast.schemas import DOCUMENT_SCHEMA
from dockcast.search.queries import SLOTS, get_or_build_snapshot_index
from dockcast.session import new_scratch_path
from dockcast.sources.catalog import FORECAST_DATA, KNOWLEDGE_BASE
from dockcast.sources.inputs import read_input, read_inputs, stream_inbox, stream_input
from dockcast.sources.workspace import Workspace
from dockcast.streaming import revisions, searches


def stream_forecast_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the forecast table from the revision stream and return it."""
    store = Workspace.fresh(spark).store()
    revisions.merge_revision_stream(store, *_read_revision_inputs(spark, data_dir))
    return store.table(FORECAST_DATA).read()


def stream_network_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly counts per capacity band from the revision stream and return them."""
    store = Workspace.fresh(spark).store()
    bands = store.table(NETWORK_BANDS).create()
    revisions.merge_revision_stream(
        store, *_read_revision_inputs(spark, data_dir), update_network_bands
    )
    return bands.read()


def stream_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the knowledge base and its change feed from the revision stream and return the documents."""
    store = Workspace.fresh(spark).store()
    documents = store.table(KNOWLEDGE_BASE).create()
    revisions.merge_revision_stream(
        store, *_read_revision_inputs(spark, data_dir), update_knowledge_base
    )
    return documents.read()


def stream_overflow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log overflow alerts from the revision stream and return them."""
    store = Workspace.fresh(spark).store()
    revisions.log_overflow_alerts(store, *_read_revision_inputs(spark, data_dir))
    return store.table(revisions.OVERFLOW_ALERTS).read()


def stream_question_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build context blocks for the question stream and return them."""
    store = Workspace.fresh(spark).store()
    questions = stream_input(spark, data_dir, "questions")
    searches.prepare_contexts(
        store, questions, *read_inputs(spark, data_dir, "kb_documents", "kb_vectors")
    )
    return store.table(searches.QUESTION_CONTEXTS).read()


def stream_search_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the search log stream into hourly counts and return them."""
    store = Workspace.fresh(spark).store()
    searches.monitor_traffic(store, stream_input(spark, data_dir, "search_log"))
    return store.table(searches.SEARCH_TRAFFIC).read()


def triggered_sync(
    spark: SparkSession, data_dir: str, n_triggers: int = 3
) -> DataFrame:
    """Replay the recorded change feed into the snapshot index in ``n_triggers`` batches and return the index."""
    index = get_or_build_snapshot_index(Workspace.fresh(spark).store(), data_dir)
    change_feed = read_input(spark, data_dir, "kb_changes")
    inbox_dir = new_scratch_path(spark, "change-inbox")
    for batch_df in _split_into_batches(change_feed, n_triggers):
        batch_df.write.mode("append").parquet(inbox_dir)
        searches.apply_change_stream(
            index, stream_inbox(spark, inbox_dir, "kb_changes")
        )
    return index.read().selectExpr(*DOCUMENT_SCHEMA, "version", SLOTS)


def _split_into_batches(change_feed: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split the change feed by hash into batches of roughly equal size, so that some changes arrive out of order."""
    return (
        change_feed.filter(f"pmod(xxhash64(id, version), {n_batches:d}) = {bucket}")
        for bucket in range(n_batches)
    )


def _read_revision_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_input(spark, data_dir, "forecasts"), read_input(
        spark, data_dir, "capacities"
    )
