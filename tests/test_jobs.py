"""Tests for batch jobs run against tables left by earlier successful or failed runs."""

from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from dockcast.operators import documents, forecasts, generation, scenarios
from dockcast.plans import incremental, queries
from dockcast.plans.incremental import catch_up, merge_revisions, update_knowledge_base
from dockcast.plans.refresh import (
    refresh,
    refresh_from_seed,
    store_documents,
    store_forecasts,
)
from dockcast.schemas import DOCUMENT_SCHEMA, FORECAST_SCHEMA
from dockcast.search.embedders import WordEmbedder
from dockcast.search.index import SearchIndex
from dockcast.sources.catalog import FORECAST_DATA, KNOWLEDGE_BASE
from dockcast.sources.inputs import read_inputs
from dockcast.sources.tables import Table
from dockcast.sources.workspace import Workspace
from dockcast.streaming.queries import stream_knowledge_base
from tests.helpers import (
    SimulatedJobFailure,
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
    stop_before_commit,
    write_tables,
)

FIRST_FEED = [(1, "A", 50, 50), (2, "A", 51, 95), (3, "B", 51, 60), (4, "B", 49, 10)]
SECOND_FEED = [(1, "A", 50, 50), (2, "A", 51, 95), (5, "A", 52, 80), (6, "B", 51, 120)]


def run(spark, workspace, feed):
    capacities_df = create_df(spark, "capacities", [("A", 100), ("B", 100)])
    rules_df = create_df(spark, "scenario_rules", [(1, "sale", "A", 0, 1.5)])
    return refresh(
        workspace, "dev", create_df(spark, "forecasts", feed), capacities_df, rules_df
    )


def assert_consistent(store):
    stored_df = store.table(KNOWLEDGE_BASE).read()
    assert_same_rows(
        stored_df, documents.knowledge_base(store.table(FORECAST_DATA).read())
    )
    indexed_df = SearchIndex(store).read().select(*DOCUMENT_SCHEMA, "embedding")
    assert_same_rows(
        indexed_df, stored_df.withColumn("embedding", WordEmbedder().embed("text"))
    )


def test_rerun_removes_stale_rows_and_embeds_only_changes(spark, workspace, store):
    report = run(spark, workspace, FIRST_FEED)
    assert (report.forecast_rows, report.documents) == (
        4,
        {"warehouse": 4, "network_summary": 3},
    )
    assert report.index_entries == {"rows": 7, "deleted": 0, "embedded": 7}
    assert run(spark, workspace, SECOND_FEED).index_entries == {
        "rows": 6,
        "deleted": 2,
        "embedded": 4,
    }
    assert run(spark, workspace, SECOND_FEED).index_entries == {
        "rows": 0,
        "deleted": 0,
        "embedded": 0,
    }
    assert_consistent(store)


@pytest.mark.parametrize(
    "table", ["forecast_data", "knowledge_base", "knowledge_base_index"]
)
def test_rerun_recovers_from_failed_run(spark, workspace, store, table):
    run(spark, workspace, FIRST_FEED)
    with stop_before_commit(table), pytest.raises(SimulatedJobFailure):
        run(spark, workspace, SECOND_FEED)
    run(spark, workspace, SECOND_FEED)
    stored_df = (
        store.table(FORECAST_DATA).read().select("warehouse", "week", "forecast")
    )
    assert collect_sorted_rows(stored_df) == [
        ("A", 50, 50),
        ("A", 51, 95),
        ("A", 52, 120),
        ("B", 51, 120),
    ]
    assert_consistent(store)


def test_refresh_from_seed_populates_all_three_tables(
    spark, awkward_dir, workspace, store
):
    warehouses_df, rules_df = read_inputs(
        spark, awkward_dir, "warehouses", "scenario_rules"
    )
    report = refresh_from_seed(
        workspace, "dev", warehouses_df, rules_df, seed=1, end_week=2, n_weeks=4
    )
    assert (
        report.forecast_rows
        == report.documents["warehouse"]
        == 4 * warehouses_df.count()
    )
    assert report.documents["network_summary"] == 4
    assert_consistent(store)
    with pytest.raises(ValueError):
        refresh_from_seed(workspace, "dev", warehouses_df, rules_df, n_weeks=0)


def test_generated_dataset_is_derived_from_sampled_inputs(spark, data_dir):
    warehouses_df, rules_df = read_inputs(
        spark, data_dir, "warehouses", "scenario_rules"
    )
    adjusted_df = scenarios.apply_scenarios(
        generation.draw_forecasts(warehouses_df), rules_df
    )
    expected_df = documents.with_warehouse_text(
        forecasts.features(adjusted_df, generation.draw_capacities(warehouses_df))
    )
    stored_df = queries.generate_dataset(spark, data_dir)
    assert_same_rows(stored_df, expected_df.select(*stored_df.columns))


def test_generated_dataset_matches_python_reference(spark, tmp_path):
    rules = [
        (1, "sale", "North", 0, 2.0),
        (2, "sale", "North", 0, 0.75),
        (3, "strike", "South", -9, 0.0),
    ]
    input_dir = write_tables(
        tmp_path, warehouses=[("North", "large"), ("South", None)], scenario_rules=rules
    )
    rows_by_key = {
        (row.warehouse, row.week): row
        for row in queries.generate_dataset(spark, input_dir).collect()
    }
    assert sorted(rows_by_key) == [
        (name, week) for name in ("North", "South") for week in range(43, 53)
    ]
    for (name, week), row in rows_by_key.items():
        factor = {("North", 52): 1.5, ("South", 43): 0}.get((name, week), 1)
        prev_forecast = rows_by_key[name, week - 1].forecast if week > 43 else None
        assert row.capacity in (
            range(110_000, 140_001) if name == "North" else range(70_000, 95_001)
        )
        assert (row.forecast, row.prev_forecast) == (
            int(row.base_forecast * factor),
            prev_forecast,
        )
        assert row.change_pct == (
            (row.forecast - prev_forecast) / prev_forecast if prev_forecast else None
        )
        assert row.utilization == row.forecast / row.capacity
        assert (
            f"volume: {row.forecast:,} units.\nCapacity: {row.capacity:,} units."
            in row.text
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.write_knowledge_base,
        queries.refresh_job,
        queries.generate_dataset,
        queries.rolling_refresh,
        stream_knowledge_base,
    ],
)
def test_writes_one_document_per_forecast_and_one_summary_per_week(
    spark, awkward_dir, workspace, store, query
):
    with mock.patch.object(Workspace, "fresh", return_value=workspace):
        query(spark, awkward_dir)
    forecast_keys = collect_sorted_rows(
        store.table(FORECAST_DATA).read().select("week", "warehouse")
    )
    summaries = sorted({("network_summary", week, None) for week, _ in forecast_keys})
    stored_df = (
        store.table(KNOWLEDGE_BASE).read().select("doc_type", "week", "warehouse")
    )
    assert collect_sorted_rows(stored_df) == summaries + [
        ("warehouse", *key) for key in forecast_keys
    ]


@pytest.mark.parametrize(
    "stop_at", ["forecast_data", "knowledge_base", "knowledge_base_index"]
)
def test_incremental_catch_up_matches_full_refresh(spark, workspace, store, stop_at):
    capacities_df = create_df(spark, "capacities", [("A", 100), ("B", 100)])
    rules_df = create_df(
        spark, "scenario_rules", [(1, "sale", "A", 0, 1.5), (2, "sale", "B", -1, 2.0)]
    )
    initial_rows = [
        (10, "A", 30, 80),
        (11, "A", 28, 50),
        (12, "B", 30, 70),
        (13, "A", 1, 5),
    ]
    # An unchanged forecast and a new week (both with scenario rules), a stale revision, and two out-of-range weeks.
    new_rows = [
        (20, "A", 30, 80),
        (5, "A", 28, 99),
        (21, "B", 29, 30),
        (22, "A", 1, 6),
        (23, "B", 31, 9),
    ]
    for environment, feed in (("dev", initial_rows), ("acc", initial_rows + new_rows)):
        refresh(
            workspace,
            environment,
            create_df(spark, "forecasts", feed),
            capacities_df,
            rules_df,
            end_week=30,
            n_weeks=3,
        )
    with stop_before_commit(stop_at), pytest.raises(SimulatedJobFailure):
        catch_up(store, create_df(spark, "forecasts", new_rows), capacities_df)
    assert catch_up(store, create_df(spark, "forecasts", new_rows), capacities_df) == {
        "rows": 3,
        "deleted": 0,
        "embedded": 3,
    }
    assert catch_up(store, create_df(spark, "forecasts", new_rows), capacities_df) == {
        "rows": 0,
        "deleted": 0,
        "embedded": 0,
    }
    stored_df = store.table(FORECAST_DATA).read()
    assert [row[:3] for row in collect_sorted_rows(stored_df)] == [
        (28, "A", 50),
        (29, "B", 60),
        (30, "A", 120),
        (30, "B", 70),
    ]
    assert_same_rows(stored_df, workspace.store("acc").table(FORECAST_DATA).read())
    assert_consistent(store)


def test_merge_recomputes_next_week_and_ignores_stale_revisions(spark, store):
    capacities_df = create_df(spark, "capacities", [("A", 100), ("B", 100)])
    table = store.table(FORECAST_DATA)
    batches = [
        ([(10, "A", 1, 50), (11, "A", 5, 60), (12, "A", 6, 70), (13, "B", 1, 10)], 4),
        ([(20, "A", 3, 30)], 2),
        ([(20, "A", 3, 30), (5, "A", 1, 99)], 0),
        # The forecast is unchanged, but its newer revision ID must be stored so the next batch is ignored as stale.
        ([(40, "B", 1, 10)], 1),
        ([(30, "B", 1, 77)], 0),
        ([(50, "A", 5, 61)], 2),
        ([(51, "A", -9, 1), (52, "A", 99, 1)], 3),
    ]
    for rows, n_written in batches:
        assert (
            merge_revisions(store, create_df(spark, "forecasts", rows), capacities_df)
            == n_written
        )
    all_revisions_df = create_df(
        spark, "forecasts", [row for rows, _ in batches for row in rows]
    )
    assert_same_rows(
        table.read(),
        forecasts.features(
            forecasts.current_forecasts(all_revisions_df), capacities_df
        ),
    )
    assert spark.table(table.name).dtypes == list(FORECAST_SCHEMA.items())


def test_revision_rewrites_only_affected_summary_part(spark, store):
    names = [f"Site {i}" for i in range(40)]
    capacities_df = create_df(spark, "capacities", [(name, 100) for name in names])
    kb_table = store.table(KNOWLEDGE_BASE)
    merge_revisions(
        store,
        create_df(
            spark, "forecasts", [(i, name, 1, 50) for i, name in enumerate(names)]
        ),
        capacities_df,
    )
    assert store_documents(store, summary_parts=4) == {
        "warehouse": 40,
        "network_summary": 4,
    }
    merge_revisions(
        store, create_df(spark, "forecasts", [(99, "Site 7", 1, 150)]), capacities_df
    )
    update_knowledge_base(store)
    assert collect_sorted_rows(kb_table.changes(after=1).select("doc_type")) == [
        ("network_summary",),
        ("warehouse",),
    ]
    assert_same_rows(
        kb_table.read(),
        documents.knowledge_base(store.table(FORECAST_DATA).read(), summary_parts=4),
    )


def test_refresh_shuffles_no_derived_columns_and_writes_compressed_files(
    spark, workspace, store
):
    with mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        run(spark, workspace, FIRST_FEED)
    _, range_exchange, upstream_plan = get_query_plan(
        replace_spy.call_args_list[0].args[1]
    ).partition("Exchange rangepartitioning(week")
    assert range_exchange and not any(
        column in upstream_plan for column in ("change_pct", "utilization", "status")
    )
    tables = (
        store.table(FORECAST_DATA),
        store.table(KNOWLEDGE_BASE),
        SearchIndex(store).table,
    )
    for table, codec in zip(tables, ("SNAPPY", "ZSTD", "ZSTD")):
        footers = [pq.read_metadata(file) for file in table.read().inputFiles()]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {codec}


def test_refresh_writes_knowledge_base_without_range_repartitioning(
    spark, workspace, store
):
    with mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        run(spark, workspace, FIRST_FEED)
    table, documents_df = replace_spy.call_args_list[1].args[:2]
    assert table.spec == KNOWLEDGE_BASE and "rangepartitioning" not in get_query_plan(
        documents_df
    )
    assert_consistent(store)


def create_skewed_week_inputs(spark):
    """Return forecasts and capacities covering every utilization band, with most rows in week 1."""
    warehouses_df = spark.range(3_000).selectExpr("id", "md5(string(id)) AS warehouse")
    forecasts_df = warehouses_df.selectExpr(
        "warehouse", "if(id % 10 = 0, 2, 1) AS week", "int(id % 131) AS forecast"
    )
    return forecasts_df, warehouses_df.selectExpr("warehouse", "100 AS capacity")


@pytest.mark.parametrize("n_parts", [1, 3])
def test_summaries_preserve_order_across_files_and_row_groups(
    spark, store, large_plans, n_parts
):
    table = store.table(FORECAST_DATA)
    spark.conf.set("parquet.block.size", "2048")
    try:
        store_forecasts(store, *create_skewed_week_inputs(spark))
    finally:
        spark.conf.unset("parquet.block.size")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        store_documents(store, n_parts)
        n_blocks = (
            table.read()
            .filter("week = 1")
            .selectExpr(table.stored_block)
            .distinct()
            .count()
        )
    assert n_blocks > len(table.read().inputFiles()) > 1
    assert_same_rows(
        store.table(KNOWLEDGE_BASE).read(),
        documents.knowledge_base(table.read(), n_parts),
    )


@pytest.mark.parametrize("step", ["merged", "unsorted", "compared"])
def test_summaries_are_correct_when_table_is_no_longer_sorted(spark, store, step):
    table, (forecasts_df, capacities_df) = store.table(
        FORECAST_DATA
    ), create_skewed_week_inputs(spark)
    store_forecasts(store, forecasts_df.filter("forecast % 2 = 0"), capacities_df)
    if step == "merged":
        merge_revisions(
            store, forecasts_df.selectExpr("*", "1L AS revision_id"), capacities_df
        )
    elif step == "unsorted":
        table.replace(table.read().selectExpr("*", "1L AS revision_id").repartition(3))
    else:
        spark.sql(f"ALTER VIEW {table.name} SET TBLPROPERTIES ('change_feed' = 'true')")
        store_forecasts(store, forecasts_df, capacities_df)
    store_documents(store)
    assert_same_rows(
        store.table(KNOWLEDGE_BASE).read(), documents.knowledge_base(table.read())
    )


def test_summaries_match_stored_rows_for_edge_case_inputs(spark, workspace, store):
    feed = [
        (1, None, 1, 5),
        (2, "A", None, 5),
        (3, "A", 1, None),
        *[(4, "", 1, 5)] * 2,
        (5, "\u00c9", 1, 5),
    ]
    feed += [(6, "B", 1, 5), (7, "Closed", 2, 5)]
    capacities = [
        ("A", 100),
        ("", 100),
        ("\u00c9", 100),
        *[("B", 100)] * 2,
        ("Closed", 0),
        (None, 100),
    ]
    inputs = {"forecasts": feed, "capacities": capacities, "scenario_rules": []}
    refresh(
        workspace,
        "dev",
        *(create_df(spark, name, rows) for name, rows in inputs.items()),
    )
    empty_fields = {"part": "", "over_capacity": "None", "near_capacity": "None"}
    assert collect_sorted_rows(
        store.table(KNOWLEDGE_BASE).read().filter("warehouse IS NULL").select("text")
    ) == [
        (
            documents.SUMMARY_TEMPLATE.format(
                week=1, underutilised=", B, B, \u00c9", **empty_fields
            ),
        ),
        (
            documents.SUMMARY_TEMPLATE.format(
                week=2, underutilised="None", **empty_fields
            ),
        ),
    ]


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if node.nodeName() == "Exchange" else 0
        return n_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_large_merge_shuffles_table_once_and_read_avoids_full_shuffle(
    spark, tmp_path, workspace, store, large_plans
):
    names = [f"Site {i}" for i in range(50)]
    issued_at = datetime(2026, 1, 1)
    revised_at = datetime(2026, 12, 1)
    rows = [(name, week, 50, issued_at) for name in names for week in range(100)]
    rows += [(name, week, 70, revised_at) for name in names for week in (40, 100)]
    feed = [(revision_id, *row) for revision_id, row in enumerate(rows)]
    input_dir = write_tables(
        tmp_path, forecasts=feed, capacities=[(name, 100) for name in names]
    )
    with (
        mock.patch.object(Workspace, "fresh", return_value=workspace),
        mock.patch("dockcast.sources.tables._FEW_RECENT", 0, create=True),
    ):
        merged_df = queries.upsert_forecast_data(spark, input_dir)
        revisions_df = forecasts.get_latest_revisions(
            create_df(spark, "forecasts", feed[-100:])
        )
        affected_df = incremental._read_affected_range(
            store.table(FORECAST_DATA), revisions_df
        )
    actions = {40: "updated", 41: "updated", 100: "inserted"}
    expected = sorted(
        (name, week, actions.get(week, "unchanged"))
        for name in names
        for week in range(101)
    )
    assert (
        collect_sorted_rows(merged_df.select("warehouse", "week", "merge_action"))
        == expected
    )
    assert (
        count_shuffled_rows(merged_df) < 1_000
        and count_shuffled_rows(affected_df) < 6_000
    )
