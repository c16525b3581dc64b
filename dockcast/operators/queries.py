"""Predefined queries that derive forecast features and documents from the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions import capacity
from dockcast.functions.weeks import Calendar
from dockcast.operators import changes, documents, forecasts, generation, scenarios
from dockcast.schemas import FORECAST_SCHEMA
from dockcast.sources.inputs import read_input, read_inputs


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid revision for each warehouse-week."""
    return forecasts.current_forecasts(read_input(spark, data_dir, "forecasts"))


def attach_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current forecasts to capacities, dropping warehouses without a valid capacity."""
    return forecasts.attach_capacity(
        current_forecasts(spark, data_dir), read_input(spark, data_dir, "capacities")
    )


def previous_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current forecast with the forecast for the warehouse's previous available week."""
    return forecasts.with_previous_forecast(current_forecasts(spark, data_dir))


def change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current forecast with its relative change from the previous available week."""
    return forecasts.with_change_pct(current_forecasts(spark, data_dir))


def utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capacity utilization of each current forecast."""
    return attach_capacity(spark, data_dir).withColumn(
        "utilization", capacity.utilization()
    )


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each current forecast by capacity status."""
    return forecasts.with_status(attach_capacity(spark, data_dir)).drop(
        "forecast", "capacity"
    )


def classify_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend of each current forecast as increase, decrease or stable."""
    return (
        change_pct(spark, data_dir)
        .withColumn("trend", capacity.trend())
        .drop("forecast", "prev_forecast")
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast table rows without applying scenarios."""
    capacities = read_input(spark, data_dir, "capacities")
    return forecasts.features(current_forecasts(spark, data_dir), capacities).select(
        *FORECAST_SCHEMA
    )


def capacity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse-weeks that are over, near or well under capacity, with their trend."""
    return forecasts.filter_to_capacity_bands(forecast_features(spark, data_dir))


def apply_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current forecast before and after applying the what-if rules."""
    rules = read_input(spark, data_dir, "scenario_rules")
    adjusted = scenarios.apply_scenarios(current_forecasts(spark, data_dir), rules)
    return adjusted.select(
        "week", "warehouse", "base_forecast", "forecast", "rules_applied"
    )


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouses with a forecast in each of the last ten weeks."""
    return forecasts.count_warehouses_by_week(
        current_forecasts(spark, data_dir), Calendar()
    )


def warehouse_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warehouse for each of the last ten weeks, with its forecast if available."""
    warehouses = read_input(spark, data_dir, "warehouses")
    return forecasts.build_week_grid(
        warehouses, current_forecasts(spark, data_dir), Calendar()
    )


def generate_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded synthetic capacity for each warehouse."""
    return generation.draw_capacities(read_input(spark, data_dir, "warehouses"))


def generate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten weeks of seeded synthetic forecasts for each warehouse."""
    return generation.draw_forecasts(read_input(spark, data_dir, "warehouses"))


def network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouses in each capacity band, per week."""
    return documents.list_warehouses_by_band(utilization(spark, data_dir))


def warehouse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the document text for each warehouse-week."""
    return documents.with_warehouse_text(forecast_features(spark, data_dir)).select(
        "week", "warehouse", "text"
    )


def network_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the network summary text for each week."""
    return documents.network_summaries(utilization(spark, data_dir)).drop("part")


def network_summary_parts(
    spark: SparkSession, data_dir: str, max_chars: int = 2_000
) -> DataFrame:
    """Split each weekly summary into parts of at most ``max_chars`` characters for embedding and prompting."""
    return documents.size_limited_summaries(utilization(spark, data_dir), max_chars)


def knowledge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build warehouse and summary documents with their IDs, without applying scenarios or writing the result."""
    return documents.knowledge_base(forecast_features(spark, data_dir))


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document ID for each warehouse-week."""
    return documents.warehouse_documents(forecast_features(spark, data_dir)).drop(
        "text"
    )


def filter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored warehouse documents for week 30."""
    filters = {"week": 30, "doc_type": documents.WAREHOUSE_TYPE}
    return documents.filter_documents(
        read_input(spark, data_dir, "kb_documents"), filters
    )


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes that the change feed makes to the snapshot."""
    return changes.net_changes(
        *read_inputs(spark, data_dir, "kb_documents", "kb_changes")
    )


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the document snapshot."""
    return changes.apply_change_feed(
        *read_inputs(spark, data_dir, "kb_documents", "kb_changes")
    )


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each document, with the version range in which each state was valid."""
    return changes.history(*read_inputs(spark, data_dir, "kb_documents", "kb_changes"))
