"""Network-wide reports.

Each week has rows for every warehouse, so these reports avoid shuffling a whole week to one task. Rows are
pre-aggregated or limited to the top k before the shuffle, or split into blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions import capacity
from dockcast.functions.weeks import week_of_year
from dockcast.operators.forecasts import WAREHOUSE_WINDOW
from dockcast.operators.skew import running_max, running_sum, with_scans

STRESS_PERCENTS = (60, 100, 110, 140, 150)

_STATUS_COUNTS = {
    "n_critical": "critical_overflow",
    "n_overflow": "overflow",
    "n_high": "high",
    "n_normal": "normal",
}


def weekly_trend(loads: DataFrame) -> DataFrame:
    """Compute weekly totals, their ten-week moving average and the week-over-week change.

    The change only includes warehouses present in both weeks.
    """
    totals = (
        loads.selectExpr("*", f"{_previous_week_value('forecast')} AS last_week")
        .groupBy("week")
        .agg(
            F.expr("count(*) AS n_warehouses"),
            F.expr("sum(forecast) AS total_forecast"),
            F.expr("sum(capacity) AS total_capacity"),
            F.expr("sum(forecast) / sum(capacity) AS utilization"),
            F.expr(
                "try_divide(sum(forecast - last_week), sum(last_week)) AS change_pct"
            ),
        )
    )
    # Explode each week so it also contributes to the moving averages of the next nine weeks.
    return (
        totals.selectExpr("*", "explode(sequence(0L, 9L)) AS ahead")
        .selectExpr(
            "*", "avg(total_forecast) OVER (PARTITION BY week + ahead) AS avg_10_weeks"
        )
        .filter("ahead = 0")
        .drop("ahead")
    )


def rank_by_utilization(loads: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k warehouses by utilization for each week, breaking ties by name."""
    rank_expr = "row_number() OVER (PARTITION BY week ORDER BY utilization DESC, warehouse) AS rank"
    return loads.selectExpr(
        "week", rank_expr, "warehouse", "forecast", "capacity", "utilization", "status"
    ).filter(f"rank <= {k:d}")


def utilization_percentiles(loads: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate weekly p50, p90 and p99 utilization, with a rank error of at most ``n_warehouses / accuracy``."""
    return (
        loads.groupBy("week")
        .agg(
            F.expr("count(*) AS n_warehouses"),
            F.expr(
                f"percentile_approx(utilization, array(0.5, 0.9, 0.99), {accuracy:d}) AS p"
            ),
        )
        .selectExpr("week", "n_warehouses", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def tier_totals(loads: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate volume, capacity and status counts by tier and week, with subtotals and a grand total."""
    tier_week_totals = (
        loads.join(warehouses, "warehouse", "left")
        .withColumn("tier", capacity.normalize_tier())
        .groupBy("tier", "week")
        .agg(
            F.expr("sum(forecast) AS forecast"),
            F.expr("sum(capacity) AS capacity"),
            *(
                F.expr(f"count_if(status = '{status}') AS {name}")
                for name, status in _STATUS_COUNTS.items()
            ),
        )
    )
    # The cube expands each input row into four, so run it on the pre-aggregated totals.
    return (
        tier_week_totals.cube("tier", "week")
        .agg(
            F.expr(
                "array('tier_week', 'tier', 'week', 'total')[grouping_id()] AS grain"
            ),
            F.expr("sum(forecast) AS total_forecast"),
            F.expr("sum(capacity) AS total_capacity"),
            F.expr("sum(forecast) / sum(capacity) AS utilization"),
            *(F.expr(f"sum({name}) AS {name}") for name in _STATUS_COUNTS),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def compute_seasonality(forecasts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute the seasonal index per tier and week of year: the mean ratio of forecast to warehouse average."""
    return (
        forecasts.join(warehouses, "warehouse")
        .selectExpr(
            "*",
            "try_divide(forecast, avg(forecast) OVER (PARTITION BY warehouse)) AS ratio",
        )
        .filter("ratio IS NOT NULL")
        .withColumns(
            {"tier": capacity.normalize_tier(), "week_of_year": week_of_year()}
        )
        .groupBy("tier", "week_of_year")
        .agg(F.expr("count(*) AS n_forecasts"), F.expr("avg(ratio) AS seasonal_index"))
    )


def count_status_transitions(loads: DataFrame) -> DataFrame:
    """Count status transitions between consecutive weeks."""
    return (
        loads.selectExpr(
            f"{_previous_week_value('status')} AS from_status", "status AS to_status"
        )
        .filter("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(F.expr("count(*) AS n_transitions"))
        .selectExpr(
            "*",
            "n_transitions / sum(n_transitions) OVER (PARTITION BY from_status) AS share",
        )
    )


def scenario_effects(adjusted_loads: DataFrame) -> DataFrame:
    """Compare base and adjusted units per ``scenario`` and week, and count the overflows caused or relieved."""
    return adjusted_loads.groupBy("scenario", "week").agg(
        F.expr("count(*) AS n_warehouses"),
        F.expr("sum(base_forecast) AS base_units"),
        F.expr("sum(forecast) AS scenario_units"),
        F.expr(
            "count_if(forecast > capacity AND base_forecast <= capacity) AS newly_over"
        ),
        F.expr(
            "count_if(forecast <= capacity AND base_forecast > capacity) AS relieved"
        ),
    )


def stress_test(
    loads: DataFrame, percents: Sequence[int] = STRESS_PERCENTS
) -> DataFrame:
    """Compute weekly capacity band counts with all forecasts scaled to each of the given percentages."""
    return (
        loads.selectExpr(
            "*",
            f"explode(array({', '.join(f'{percent:d}' for percent in percents)})) AS factor_pct",
        )
        .withColumn("forecast", F.expr("bigint(forecast * (factor_pct / 100D))"))
        .withColumn("band", capacity.band("forecast / capacity"))
        .groupBy("factor_pct", "week")
        .agg(
            F.expr("sum(forecast) AS total_forecast"),
            *capacity.band_counts(),
            F.expr("sum(greatest(forecast - capacity, 0)) AS excess_units"),
        )
    )


def band_totals(loads: DataFrame) -> DataFrame:
    """Return the warehouse count, total volume and capacity band counts for each week."""
    return (
        loads.withColumn("band", capacity.band())
        .groupBy("week")
        .agg(
            F.expr("count(*) AS n_warehouses"),
            F.expr("sum(forecast) AS total_forecast"),
            *capacity.band_counts(),
        )
    )


def plan_transfers(loads: DataFrame) -> DataFrame:
    """Allocate each week's excess units to underutilized warehouses, largest excess to largest spare capacity first.

    Cumulative sums in that order assign an interval of units to each sender and each receiver. A transfer is the
    overlap of a sender's and a receiver's intervals, and every overlap begins at the start of one of them. Two
    prefix scans therefore replace both the greedy loop and a sender-receiver join.
    """
    candidates = (
        loads.withColumn("band", capacity.band())
        .filter("band IN ('over', 'under')")
        .selectExpr(
            "week", "band", "warehouse", "-abs(forecast - capacity) AS priority"
        )
    )
    intervals = with_scans(
        candidates,
        ["week", "band"],
        ["priority", "warehouse"],
        stop=running_sum("-priority"),
    )
    intervals = intervals.selectExpr(
        "week", "band", "warehouse", "stop + priority AS start", "stop"
    )
    active_intervals = with_scans(
        intervals,
        ["week"],
        ["start", "band"],
        giving=running_max("if(band = 'over', struct(stop, warehouse), NULL)"),
        taking=running_max("if(band = 'under', struct(stop, warehouse), NULL)"),
    )
    return active_intervals.filter(
        "giving.stop > start AND taking.stop > start"
    ).selectExpr(
        "week",
        "giving.warehouse AS sender",
        "taking.warehouse AS receiver",
        "least(giving.stop, taking.stop) - start AS units",
    )


def _previous_week_value(column: str) -> str:
    """Return SQL for a warehouse's ``column`` value in the previous week, or null if that week is missing."""
    return f"if(lag(week) OVER ({WAREHOUSE_WINDOW}) = week - 1L, lag({column}) OVER ({WAREHOUSE_WINDOW}), NULL)"
