"""Predefined reports over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.analytics import audits, network, retrieval, warehouses
from dockcast.operators.forecasts import compute_loads
from dockcast.operators.queries import current_forecasts, forecast_features
from dockcast.operators.scenarios import apply_each_scenario, apply_scenarios
from dockcast.sources.inputs import read_input, read_inputs
from dockcast.sources.search_log import (
    decode_hits,
    decode_requests,
    deduplicate_requests,
)
from dockcast.sources.workspace import Workspace


def current_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current forecasts, utilization and status for warehouses with positive capacity."""
    return compute_loads(
        current_forecasts(spark, data_dir), read_input(spark, data_dir, "capacities")
    )


def over_capacity_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse-weeks that exceed capacity, with their excess units."""
    return warehouses.overflows(current_loads(spark, data_dir))


def capacity_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse-weeks that are within capacity but close to it or rising fast."""
    return warehouses.build_watchlist(current_loads(spark, data_dir))


def overflow_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each overflow to a structural capacity shortfall, a weekly demand swing or a scenario."""
    capacities, rules = read_inputs(spark, data_dir, "capacities", "scenario_rules")
    return warehouses.attribute_overflow_causes(
        compute_loads(
            apply_scenarios(current_forecasts(spark, data_dir), rules), capacities
        )
    )


def surplus_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spare capacity for warehouses that run below 70% utilization."""
    return warehouses.summarize_spare_capacity(current_loads(spark, data_dir))


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's average and peak utilization and its status in the end week."""
    return warehouses.build_utilization_profiles(current_loads(spark, data_dir))


def overflow_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warehouse's streaks of consecutive weeks over capacity."""
    return warehouses.find_overflow_streaks(current_loads(spark, data_dir))


def backlog_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly backlogs, carrying excess units over to the following weeks."""
    return warehouses.compute_backlogs(current_loads(spark, data_dir))


def forecast_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect forecasts that are outliers relative to the warehouse's previous ten weeks."""
    return warehouses.detect_anomalies(current_forecasts(spark, data_dir))


def network_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's weekly totals, like-for-like change and ten-week moving average."""
    return network.weekly_trend(current_loads(spark, data_dir))


def top_utilized_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five warehouses by utilization for each week."""
    return network.rank_by_utilization(current_loads(spark, data_dir))


def utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each week's median, 90th and 99th percentile of utilization."""
    return network.utilization_percentiles(current_loads(spark, data_dir))


def tier_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by tier and week, with subtotals and a grand total."""
    return network.tier_totals(
        current_loads(spark, data_dir), read_input(spark, data_dir, "warehouses")
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal demand index by tier and week of year."""
    return network.compute_seasonality(
        current_forecasts(spark, data_dir), read_input(spark, data_dir, "warehouses")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse status transitions between consecutive weeks."""
    return network.count_status_transitions(current_loads(spark, data_dir))


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scenario's impact on volume and overflows in isolation."""
    capacities, rules = read_inputs(spark, data_dir, "capacities", "scenario_rules")
    return network.scenario_effects(
        compute_loads(
            apply_each_scenario(current_forecasts(spark, data_dir), rules), capacities
        )
    )


def scenario_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly capacity band counts with each standard stress factor applied network-wide."""
    return network.stress_test(current_loads(spark, data_dir))


def overflow_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weekly transfers from over-capacity warehouses to underutilized ones."""
    return network.plan_transfers(current_loads(spark, data_dir))


def forecast_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by outcome and quarantine rejected rows in a new workspace."""
    return audits.audit_feed(
        Workspace.fresh(spark).store(),
        *read_inputs(spark, data_dir, "forecasts", "capacities")
    )


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing weeks within each warehouse's time series."""
    return audits.find_forecast_gaps(current_forecasts(spark, data_dir))


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's forecast drift from first to latest revision."""
    return audits.compute_revision_drift(
        *read_inputs(spark, data_dir, "forecasts", "capacities")
    )


def document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly coverage gaps between the document store and the forecasts."""
    return audits.audit_document_coverage(
        current_loads(spark, data_dir), read_input(spark, data_dir, "kb_documents")
    )


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find precomputed vectors that are missing, invalid or orphaned."""
    return audits.audit_vectors(
        *read_inputs(spark, data_dir, "kb_documents", "kb_vectors")
    )


def grounded_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged hit to the current forecast metrics for its warehouse-week."""
    search_log, capacities = read_inputs(spark, data_dir, "search_log", "capacities")
    return retrieval.with_forecast_metrics(
        decode_hits(search_log), current_forecasts(spark, data_dir), capacities
    )


def retrieval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly precision and recall of the top 50 documents for the overflow question."""
    return retrieval.overflow_recall(forecast_features(spark, data_dir))


def stale_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged hits that were served after their document was updated or deleted."""
    search_log, change_feed = read_inputs(spark, data_dir, "search_log", "kb_changes")
    return retrieval.find_stale_hits(decode_hits(search_log), change_feed)


def retrieval_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct documents and warehouses in each day's search results."""
    return retrieval.daily_search_metrics(
        decode_requests(read_input(spark, data_dir, "search_log"))
    )


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions that account for at least 1% of logged requests."""
    return retrieval.find_frequent_questions(
        deduplicate_requests(read_input(spark, data_dir, "search_log"))
    )
