"""Streaming jobs that consume the forecast revision feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.forecasts import (
    FORECAST_KEY,
    filter_valid_revisions,
    with_status,
)
from dockcast.operators.skew import adaptive_skew_join
from dockcast.plans.incremental import merge_revisions
from dockcast.sources.catalog import FORECAST_DATA
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store
from dockcast.streaming.triggers import run_available_now

OVERFLOW_ALERTS = TableSpec(
    "overflow_alerts",
    {
        "warehouse": "string",
        "week": "int",
        "severity": "string",
        "capacity": "int",
        "revision_id": "bigint",
        "forecast": "int",
    },
    ("warehouse", "week", "severity"),
    order=("week", "warehouse"),
)


def merge_revision_stream(
    store: Store,
    revisions: DataFrame,
    capacities: DataFrame,
    *downstream_updates: Callable[[Store], object]
) -> None:
    """Merge each micro-batch into the forecast table, then run ``downstream_updates`` to refresh derived tables."""

    def process_batch(batch_df: DataFrame) -> None:
        merge_revisions(store, batch_df, capacities)
        for update in downstream_updates:
            update(store)

    run_available_now(revisions, store.table(FORECAST_DATA), process_batch)


def log_overflow_alerts(
    store: Store, revisions: DataFrame, capacities: DataFrame
) -> None:
    """Log one alert per warehouse, week and overflow severity, in the micro-batch where it first occurs."""
    alerts = store.table(OVERFLOW_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        # Every revision is checked, not just the latest, so a warehouse with many revisions can skew the join.
        joined_df = adaptive_skew_join(
            filter_valid_revisions(batch_df),
            capacities.filter("capacity > 0"),
            ["warehouse"],
        )
        first_overflows = (
            with_status(joined_df)
            .filter("forecast > capacity")
            .groupBy(*FORECAST_KEY, F.expr("status AS severity"), "capacity")
            .agg(
                F.expr("min(revision_id) AS revision_id"),
                F.expr("min_by(forecast, revision_id) AS forecast"),
            )
        )
        alerts.insert_new(first_overflows)

    run_available_now(revisions, alerts, process_batch)
