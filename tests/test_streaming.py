"""Test the streaming jobs with out-of-order input, duplicate records and one mid-batch failure."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockcast.operators.changes import apply_change_feed
from dockcast.plans.incremental import (
    NETWORK_BANDS,
    update_knowledge_base,
    update_network_bands,
)
from dockcast.portable_sql import load_statement
from dockcast.schemas import DOCUMENT_SCHEMA
from dockcast.search.index import SearchIndex
from dockcast.search.queries import SLOTS, get_or_build_snapshot_index
from dockcast.sources.catalog import FORECAST_DATA, KNOWLEDGE_BASE
from dockcast.sources.inputs import read_input, read_inputs, stream_inbox
from dockcast.sources.tables import Table
from dockcast.streaming import revisions, searches
from dockcast.streaming.queries import stream_knowledge_base
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    stop_before_commit,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a table in overlapping chunks, failing the second trigger before a given table commits."""

    def run(input_name, trigger, failing_table):
        rows = pq.read_table(f"{awkward_dir}/{input_name}.parquet")
        chunk_size = len(rows) // 3
        stream = stream_inbox(spark, str(tmp_path), input_name, batch_bytes=1)
        pq.write_table(rows[:chunk_size], tmp_path / "first.parquet")
        trigger(stream)
        pq.write_table(
            rows[chunk_size - 5 : 2 * chunk_size], tmp_path / "second.parquet"
        )
        with stop_before_commit(failing_table), pytest.raises(StreamingQueryException):
            trigger(stream)
        pq.write_table(rows[2 * chunk_size :], tmp_path / "third.parquet")
        pq.write_table(rows[:chunk_size], tmp_path / "first-again.parquet")
        trigger(stream)

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, load_statement(name))


def test_revisions_propagate_to_all_derived_tables(
    spark, awkward_dir, store, deliver, expected
):
    capacities = read_input(spark, awkward_dir, "capacities")
    documents = store.table(KNOWLEDGE_BASE)
    index = SearchIndex(store)
    update_callbacks = (
        update_network_bands,
        update_knowledge_base,
        lambda _: index.sync(documents),
    )

    def trigger(stream):
        revisions.merge_revision_stream(store, stream, capacities, *update_callbacks)

    deliver("forecasts", trigger, "knowledge_base")
    assert_same_rows(
        store.table(FORECAST_DATA).read(), expected("stream_forecast_data")
    )
    assert_same_rows(
        store.table(NETWORK_BANDS).read(), expected("stream_network_bands")
    )
    assert_same_rows(documents.read(), expected("stream_knowledge_base"))
    assert_same_rows(
        apply_change_feed(documents.read().limit(0), documents.changes()),
        documents.read(),
    )
    assert (
        documents.changes().filter("change_type = 'insert'").count()
        == documents.read().count()
    )
    assert_same_rows(index.read().select(*DOCUMENT_SCHEMA), documents.read())


def test_first_batch_collects_only_warehouse_names_without_range_partitioning(
    spark, awkward_dir, expected
):
    with mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        assert_same_rows(
            stream_knowledge_base(spark, awkward_dir), expected("stream_knowledge_base")
        )
    table, documents_df = replace_spy.call_args.args[:2]
    plan = get_query_plan(documents_df)
    assert table.spec == KNOWLEDGE_BASE and "rangepartitioning" not in plan
    assert re.search(
        r"collect_list\(if \(\(band#\d+ = over\)\) warehouse#\d+ else null", plan
    )


def test_each_alert_is_emitted_once(spark, awkward_dir, store, deliver, expected):
    capacities = read_input(spark, awkward_dir, "capacities")
    deliver(
        "forecasts",
        lambda stream: revisions.log_overflow_alerts(store, stream, capacities),
        "overflow_alerts",
    )
    alerts = store.table(revisions.OVERFLOW_ALERTS).changes()
    key_columns = ["warehouse", "week", "severity", "capacity"]
    assert_same_rows(
        alerts.select(*key_columns),
        expected("stream_overflow_alerts").select(key_columns),
    )
    revision_columns = ["revision_id", "warehouse", "week", "forecast"]
    forecasts = read_input(spark, awkward_dir, "forecasts")
    assert set(collect_sorted_rows(alerts.select(*revision_columns))) <= set(
        collect_sorted_rows(forecasts.select(*revision_columns))
    )


def test_late_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    awkward_dir, store, deliver, expected
):
    index = get_or_build_snapshot_index(store, awkward_dir)
    deliver(
        "kb_changes",
        lambda stream: searches.apply_change_stream(index, stream),
        "knowledge_base_index",
    )
    assert_same_rows(
        index.read().selectExpr(*DOCUMENT_SCHEMA, "version", SLOTS),
        expected("triggered_sync"),
    )


def test_each_question_gets_one_context(spark, awkward_dir, store, deliver, expected):
    corpus = read_inputs(spark, awkward_dir, "kb_documents", "kb_vectors")
    deliver(
        "questions",
        lambda stream: searches.prepare_contexts(store, stream, *corpus),
        "question_contexts",
    )
    assert_same_rows(
        store.table(searches.QUESTION_CONTEXTS).read(),
        expected("stream_question_contexts"),
    )


def test_each_request_is_counted_once_in_any_time_zone(spark, store, deliver, expected):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        deliver(
            "search_log",
            lambda stream: searches.monitor_traffic(store, stream),
            "search_traffic",
        )
        assert_same_rows(
            store.table(searches.SEARCH_TRAFFIC).read(),
            expected("stream_search_traffic"),
        )
