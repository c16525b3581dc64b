"""Data skipping tests: small batches and filtered searches read only a small fraction of a multi-file table."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dockcast.analytics.network import band_totals
from dockcast.operators import documents, forecasts
from dockcast.plans.incremental import (
    NETWORK_BANDS,
    merge_revisions,
    update_knowledge_base,
    update_network_bands,
)
from dockcast.search.index import SearchIndex
from dockcast.sources.catalog import FORECAST_DATA, KNOWLEDGE_BASE
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def many_small_files(spark):
    """Simulate a large table's layout by writing many files, each with many Parquet pages."""
    spark.conf.set("parquet.page.row.count.limit", "1000")
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    ):
        yield
    spark.conf.unset("parquet.page.row.count.limit")
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@contextmanager
def reading(spark, *tables):
    """Measure the bytes Spark reads as a fraction of the tables' total file size, set as ``share`` on exit."""

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    total_bytes = sum(
        Path(urlparse(file).path).stat().st_size
        for table in tables
        for file in table.read().inputFiles()
    )
    metrics = SimpleNamespace()
    bytes_before = get_bytes_read()
    yield metrics
    metrics.share = (get_bytes_read() - bytes_before) / total_bytes


def fingerprint(df):
    return df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()


def test_small_batch_skips_most_data_and_matches_full_rebuild(spark, store):
    warehouses_df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS warehouse")
    capacities_df = warehouses_df.selectExpr("warehouse", "int(1e6 + id) AS capacity")
    # The weeks are sparse, so a revision's previous and next rows must be found across gaps.
    feed_df = warehouses_df.selectExpr(
        "*", "explode(sequence(-300, 400, 100)) AS week"
    ).selectExpr(
        "id AS revision_id",
        "warehouse",
        "week",
        "int(pmod(xxhash64(id, week), 1e6) * 0.3 + 7e5) AS forecast",
    )
    batch_df = warehouses_df.filter("id = 77").selectExpr(
        "id + 1 AS revision_id", "warehouse", "50 AS week", "5 AS forecast"
    )
    forecast_table = store.table(FORECAST_DATA)
    kb_table = store.table(KNOWLEDGE_BASE)
    merge_revisions(store, feed_df, capacities_df)
    update_network_bands(store)
    update_knowledge_base(store)

    with reading(spark, forecast_table) as merge_metrics:
        assert merge_revisions(store, batch_df, capacities_df) == 2
    with reading(spark, forecast_table) as bands_metrics:
        update_network_bands(store)
    with reading(spark, forecast_table, kb_table) as kb_metrics:
        update_knowledge_base(store)
    assert len(forecast_table.read().inputFiles()) >= 8
    assert (
        0 < merge_metrics.share < 0.2
        and bands_metrics.share < 0.2
        and kb_metrics.share < 0.3
    )

    rebuilt_df = forecasts.features(
        forecasts.current_forecasts(feed_df.union(batch_df)), capacities_df
    )
    assert fingerprint(forecast_table.read()) == fingerprint(rebuilt_df)
    assert fingerprint(kb_table.read()) == fingerprint(
        documents.knowledge_base(forecast_table.read())
    )
    assert_same_rows(
        store.table(NETWORK_BANDS).read(), band_totals(forecast_table.read())
    )


def test_replace_does_not_rescan_new_documents(spark, workspace):
    columns = (
        "md5(string(id)) AS id",
        "int(id % 40) AS week",
        "'A' AS warehouse",
        "'memo' AS doc_type",
    )
    small_df, large_df = (
        spark.range(n).selectExpr(*columns, "sha2(string(id), 512) AS text")
        for n in (100, 50_000)
    )
    table, rebuilt_table = (
        workspace.store(environment).table(KNOWLEDGE_BASE)
        for environment in ("dev", "acc")
    )
    table.replace(small_df)
    rebuilt_table.replace(large_df)
    with reading(spark, rebuilt_table) as replace_metrics:
        assert table.replace(large_df) == {"rows": 50_000}
    assert 0 < replace_metrics.share < 0.3
    assert fingerprint(table.read()) == fingerprint(rebuilt_table.read())
    assert fingerprint(table.changes(after=1).select(*large_df.columns)) == fingerprint(
        large_df.exceptAll(small_df)
    )


def test_week_filter_and_small_sync_skip_most_index_data(spark, store):
    text_expr = (
        "concat_ws(' ', transform(sequence(1, 40), n -> hex(xxhash64(id, n)))) AS text"
    )
    columns = (
        "md5(string(id)) AS id",
        "int(id % 40) AS week",
        "'A' AS warehouse",
        "'memo' AS doc_type",
        text_expr,
    )
    documents_df = spark.range(40_000).selectExpr(*columns)
    index = SearchIndex(store).create_if_absent(documents_df)
    moved_doc, edited_doc = documents_df.filter("week = 7").take(2)

    with reading(spark, index.table) as search_metrics:
        assert collect_sorted_rows(
            index.search(moved_doc.text, 1, {"week": 7}).select("id", "score")
        ) == [(moved_doc.id, 1.0)]
    changes = [
        (moved_doc.id, 99, "A", "memo", moved_doc.text, "update", 1),
        (*edited_doc[:4], "new words", "update", 1),
    ]
    with reading(spark, index.table) as sync_metrics:
        assert index.apply_changes(create_df(spark, "kb_changes", changes)) == {
            "rows": 2,
            "deleted": 0,
            "embedded": 1,
        }
    assert 0 < search_metrics.share < 0.15 and sync_metrics.share < 0.15
    assert collect_sorted_rows(
        index.search(moved_doc.text, 5, {"week": 99}).select("id", "score")
    ) == [(moved_doc.id, 1.0)]
