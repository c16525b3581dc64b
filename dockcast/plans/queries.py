"""Predefined queries that run the batch jobs on the input tables in ``data_dir``.

Each query runs in a fresh workspace and reads its result back from the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.weeks import END_WEEK
from dockcast.operators.forecasts import FORECAST_KEY, get_latest_revisions
from dockcast.operators.generation import draw_forecasts
from dockcast.operators.scenarios import apply_scenarios
from dockcast.plans.incremental import catch_up, merge_revisions
from dockcast.plans.refresh import (
    refresh,
    refresh_from_seed,
    store_documents,
    store_forecasts,
)
from dockcast.schemas import DOCUMENT_SCHEMA, FORECAST_SCHEMA
from dockcast.search.index import SearchIndex
from dockcast.search.queries import SLOTS
from dockcast.sources.catalog import FORECAST_DATA, KNOWLEDGE_BASE
from dockcast.sources.inputs import read_inputs
from dockcast.sources.workspace import Store, Workspace

_REFRESH_INPUTS = ("forecasts", "capacities", "scenario_rules")
_DEFAULT_CUTOFF = "2026-11-02 00:00:00"
_ACTION = "decode(change_type, 'insert', 'inserted', 'update', 'updated', 'unchanged')"


def refresh_job(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Run the scheduled refresh on all weeks of the feed and return the resulting search index."""
    workspace = Workspace.fresh(spark)
    refresh(workspace, environment, *read_inputs(spark, data_dir, *_REFRESH_INPUTS))
    return (
        SearchIndex(workspace.store(environment))
        .read()
        .selectExpr(*DOCUMENT_SCHEMA, SLOTS)
    )


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh on synthetic forecasts and return each row with its base forecast and document text."""
    workspace = Workspace.fresh(spark)
    warehouses, rules = read_inputs(spark, data_dir, "warehouses", "scenario_rules")
    refresh_from_seed(workspace, "dev", warehouses, rules)
    store = workspace.store("dev")
    return (
        draw_forecasts(warehouses)
        .selectExpr(*FORECAST_KEY, "forecast AS base_forecast")
        .join(store.table(FORECAST_DATA).read(), FORECAST_KEY)
        .join(
            store.table(KNOWLEDGE_BASE).read().select(*FORECAST_KEY, "text"),
            FORECAST_KEY,
        )
        .selectExpr("week", "* EXCEPT (week)")
    )


def rolling_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-week refresh for two consecutive end weeks and return the second run's knowledge base changes."""
    workspace = Workspace.fresh(spark)
    inputs = read_inputs(spark, data_dir, *_REFRESH_INPUTS)
    document_table = workspace.store("dev").table(KNOWLEDGE_BASE)
    refresh(workspace, "dev", *inputs, end_week=END_WEEK - 1, n_weeks=10)
    initial_version = document_table.version
    initial_documents = document_table.read()
    refresh(workspace, "dev", *inputs, end_week=END_WEEK, n_weeks=10)
    return (
        document_table.changes(after=initial_version)
        .join(initial_documents.selectExpr("id", "text AS old_text"), "id", "left")
        .selectExpr(
            "doc_type",
            "week",
            "warehouse",
            "change_type",
            "old_text",
            "if(change_type = 'delete', NULL, text) AS new_text",
        )
    )


def catch_up_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = _DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh ten weeks from revisions issued before ``cutoff``, apply the rest incrementally, and return the index."""
    workspace = Workspace.fresh(spark)
    store = workspace.store("dev")
    document_table = store.table(KNOWLEDGE_BASE)
    revisions, capacities, rules = read_inputs(spark, data_dir, *_REFRESH_INPUTS)
    before_cutoff = f"issued_at < TIMESTAMP_NTZ '{cutoff}'"
    refresh(
        workspace, "dev", revisions.filter(before_cutoff), capacities, rules, n_weeks=10
    )
    initial_version = document_table.version
    catch_up(store, revisions.filter(f"NOT {before_cutoff}"), capacities)
    return (
        SearchIndex(store)
        .read()
        .join(
            document_table.changes(after=initial_version).select("id", "change_type"),
            "id",
            "left",
        )
        .join(store.table(FORECAST_DATA).read(), FORECAST_KEY, "left")
        .selectExpr(
            "doc_type",
            "week",
            "warehouse",
            "forecast",
            "status",
            "text",
            SLOTS,
            f"{_ACTION} AS action",
        )
    )


def write_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest scenario-adjusted forecasts with their features."""
    return _store_with_adjusted_forecasts(spark, data_dir).table(FORECAST_DATA).read()


def write_knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents generated from the latest scenario-adjusted forecasts."""
    store = _store_with_adjusted_forecasts(spark, data_dir)
    store_documents(store)
    return store.table(KNOWLEDGE_BASE).read()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast table and the knowledge base, and return row counts by table and document type."""
    store = _store_with_adjusted_forecasts(spark, data_dir)
    store_documents(store)
    forecasts, documents = (
        store.table(spec).read().selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in (FORECAST_DATA, KNOWLEDGE_BASE)
    )
    all_rows = forecasts.unionByName(documents, allowMissingColumns=True)
    return (
        all_rows.groupBy("table_name", "doc_type")
        .count()
        .withColumnRenamed("count", "n_rows")
    )


def preview_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest forecasts without applying scenarios and return the first ten rows in key order."""
    store = Workspace.fresh(spark).store()
    revisions, capacities = read_inputs(spark, data_dir, "forecasts", "capacities")
    store_forecasts(store, get_latest_revisions(revisions), capacities)
    return (
        store.table(FORECAST_DATA)
        .read()
        .select(*FORECAST_KEY, "utilization", "status")
        .orderBy(*FORECAST_KEY)
        .limit(10)
    )


def upsert_forecast_data(
    spark: SparkSession, data_dir: str, cutoff: str = _DEFAULT_CUTOFF
) -> DataFrame:
    """Load the revisions issued before ``cutoff``, upsert the rest, and return each row with its merge action."""
    store = Workspace.fresh(spark).store()
    table = store.table(FORECAST_DATA)
    revisions, capacities = read_inputs(spark, data_dir, "forecasts", "capacities")
    before_cutoff = f"issued_at < TIMESTAMP_NTZ '{cutoff}'"
    store_forecasts(
        store, get_latest_revisions(revisions.filter(before_cutoff)), capacities
    )
    initial_version = table.version
    merge_revisions(store, revisions.filter(f"NOT {before_cutoff}"), capacities)
    return table.read_with_changes(after=initial_version).selectExpr(
        *FORECAST_SCHEMA, f"{_ACTION} AS merge_action"
    )


def _store_with_adjusted_forecasts(spark: SparkSession, data_dir: str) -> Store:
    store = Workspace.fresh(spark).store()
    revisions, capacities, rules = read_inputs(spark, data_dir, *_REFRESH_INPUTS)
    store_forecasts(
        store, apply_scenarios(get_latest_revisions(revisions), rules), capacities
    )
    return store
