"""Derive current forecasts and their capacity features from the revision feed.

The feed is first deduplicated to one row per warehouse and week. Partial aggregation combines rows before
the shuffle, so a frequently revised warehouse does not cause skew, and downstream window partitions hold
at most one row per calendar week.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions import capacity
from dockcast.functions.weeks import Calendar
from dockcast.schemas import FORECAST_SCHEMA

FORECAST_KEY = ["warehouse", "week"]
WAREHOUSE_WINDOW = "PARTITION BY warehouse ORDER BY week"


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions with a non-null warehouse and week and a non-negative forecast."""
    return revisions.filter(
        "warehouse IS NOT NULL AND week IS NOT NULL AND forecast >= 0"
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the valid revision with the highest ``revision_id`` for each warehouse and week."""
    return (
        filter_valid_revisions(revisions)
        .groupBy(*FORECAST_KEY)
        .agg(
            F.expr("max_by(forecast, revision_id) AS forecast"),
            F.expr("max(revision_id) AS revision_id"),
        )
    )


def current_forecasts(revisions: DataFrame) -> DataFrame:
    """Select ``week``, ``warehouse`` and ``forecast`` from the latest revisions."""
    return get_latest_revisions(revisions).select("week", "warehouse", "forecast")


def attach_capacity(forecasts: DataFrame, capacities: DataFrame) -> DataFrame:
    """Add ``capacity``, dropping the warehouses whose capacity is missing or negative."""
    valid_capacities = capacities.filter("capacity >= 0").select(
        "warehouse", "capacity"
    )
    return forecasts.join(valid_capacities, "warehouse").select(
        *forecasts.columns, "capacity"
    )


def with_previous_forecast(forecasts: DataFrame) -> DataFrame:
    """Add ``prev_forecast``, the warehouse's forecast for the preceding week, skipping missing weeks."""
    return forecasts.withColumn(
        "prev_forecast", F.expr(f"lag(forecast) OVER ({WAREHOUSE_WINDOW})")
    )


def with_change_pct(forecasts: DataFrame) -> DataFrame:
    """Add ``prev_forecast`` and ``change_pct``."""
    return with_previous_forecast(forecasts).withColumn("change_pct", capacity.change())


def with_status(forecasts: DataFrame) -> DataFrame:
    """Add ``utilization`` and ``status``. Requires a ``capacity`` column."""
    return forecasts.withColumn("utilization", capacity.utilization()).withColumn(
        "status", capacity.status()
    )


def features(
    forecasts: DataFrame,
    capacities: DataFrame,
    sort_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute the forecast table columns, followed by any extra columns in ``forecasts``.

    ``sort_fn`` sorts the rows before the ratios and status are added, which keeps those columns out of its shuffle.
    """
    extra_cols = [name for name in forecasts.columns if name not in FORECAST_SCHEMA]
    series = sort_fn(with_previous_forecast(attach_capacity(forecasts, capacities)))
    return with_status(series.withColumn("change_pct", capacity.change())).select(
        *FORECAST_SCHEMA, *extra_cols
    )


def compute_loads(forecasts: DataFrame, capacities: DataFrame) -> DataFrame:
    """Add ``capacity``, ``utilization`` and ``status``, keeping only warehouses with positive capacity."""
    return with_status(attach_capacity(forecasts, capacities.filter("capacity > 0")))


def filter_to_capacity_bands(features_df: DataFrame) -> DataFrame:
    """Return the :func:`features` rows that are over, near or well under capacity, with their band and trend."""
    return (
        features_df.withColumns({"band": capacity.band(), "trend": capacity.trend()})
        .filter("band IS NOT NULL")
        .select("week", "warehouse", "utilization", "band", "trend")
    )


def build_week_grid(
    warehouses: DataFrame, forecasts: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one row per warehouse and calendar week, with a null forecast where none exists."""
    return (
        warehouses.withColumn("week", calendar.each_week())
        .join(forecasts.filter(calendar.covers()), FORECAST_KEY, "left")
        .selectExpr(
            "warehouse",
            "tier",
            "week",
            f"week - {calendar.end_week:d} AS week_offset",
            "forecast",
        )
    )


def count_warehouses_by_week(forecasts: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the warehouses with a forecast in each calendar week, including weeks with none."""
    weeks = forecasts.sparkSession.range(
        calendar.first_week, calendar.end_week + 1
    ).selectExpr("int(id) AS week")
    counts = forecasts.filter(calendar.covers()).groupBy("week").count()
    return weeks.join(counts, "week", "left").selectExpr(
        "week",
        f"week - {calendar.end_week:d} AS week_offset",
        "coalesce(count, 0) AS n_warehouses",
    )
