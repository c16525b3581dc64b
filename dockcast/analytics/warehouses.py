"""Reports along each warehouse's own series of weeks.

Most take ``loads``, the rows of :func:`dockcast.operators.forecasts.loads`. All windows and groups are by
warehouse, so one shuffle serves the capacity join and the whole report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions import capacity
from dockcast.functions.arrays import pushdown_barrier, let, sorted_array_median
from dockcast.functions.weeks import END_WEEK
from dockcast.operators.forecasts import WAREHOUSE_WINDOW, with_previous_forecast

_CUMULATIVE_WINDOW = (
    f"{WAREHOUSE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)

# A warehouse's capacity is constant, so its fullest week is the earliest with its highest forecast. Ordering by
# one number instead of a struct keeps the aggregate hash-based.
_PEAK_WEEK = "max_by(week, shiftleft(bigint(forecast), 32) - week) AS peak_week"


def overflows(loads: DataFrame) -> DataFrame:
    """The warehouse-weeks that exceed capacity, and by how many units."""
    return loads.filter("forecast > capacity").selectExpr(
        "week",
        "warehouse",
        "forecast",
        "capacity",
        "forecast - capacity AS excess_units",
        "utilization",
        "status",
    )


def build_watchlist(loads: DataFrame) -> DataFrame:
    """The warehouse-weeks within capacity that are near it, or would exceed it if the last rise came again."""
    reason = """CASE WHEN band = 'near' AND projected > capacity THEN 'both'
                     WHEN band = 'near' THEN 'near'
                     WHEN projected > capacity THEN 'rising' END AS reason"""
    return (
        with_previous_forecast(loads)
        .withColumns(
            {
                "projected": F.expr("2L * forecast - prev_forecast"),
                "band": capacity.band(),
            }
        )
        .selectExpr(
            "week",
            "warehouse",
            "forecast",
            "capacity",
            "utilization",
            "projected",
            reason,
        )
        .filter("forecast <= capacity AND reason IS NOT NULL")
    )


def attribute_overflow_causes(adjusted_loads: DataFrame) -> DataFrame:
    """Split each overflow into a site too small for its median week, an unusual week, and scenarios.

    The loads must have the ``base_forecast`` from before the scenarios.
    """
    return (
        adjusted_loads.selectExpr(
            "*", "median(base_forecast) OVER (PARTITION BY warehouse) AS usual"
        )
        .filter("forecast > capacity")
        .selectExpr(
            "week",
            "warehouse",
            "forecast",
            "forecast - capacity AS excess_units",
            "usual - capacity AS structural_units",
            "base_forecast - usual AS swing_units",
            "forecast - base_forecast AS scenario_units",
        )
        .selectExpr(
            "*",
            """CASE greatest(structural_units, swing_units, scenario_units)
                   WHEN structural_units THEN 'structural'
                   WHEN swing_units THEN 'swing'
                   ELSE 'scenario' END AS driver""",
        )
    )


def summarize_spare_capacity(loads: DataFrame) -> DataFrame:
    """The warehouses that are ever underused: how often, and how much room they leave then."""
    return (
        loads.withColumn("band", capacity.band())
        .groupBy("warehouse", "capacity")
        .agg(
            F.expr("count(*) AS n_weeks"),
            F.expr("count_if(band = 'under') AS weeks_under"),
            F.expr(
                "sum(capacity - forecast) FILTER (WHERE band = 'under') AS spare_units"
            ),
            F.expr("min(utilization) AS min_utilization"),
            F.expr("max(week) FILTER (WHERE band = 'under') AS last_week_under"),
        )
        .filter("weeks_under > 0")
    )


def build_utilization_profiles(loads: DataFrame, end_week: int = END_WEEK) -> DataFrame:
    """Per warehouse, its mean and peak utilization, how often it overflows, and its status in the end week."""
    return (
        loads.groupBy("warehouse", "capacity")
        .agg(
            F.expr("count(*) AS n_weeks"),
            F.expr("count_if(forecast > capacity) AS weeks_over"),
            F.expr("avg(utilization) AS mean_utilization"),
            F.expr("max(utilization) AS peak_utilization"),
            F.expr(_PEAK_WEEK),
            F.expr(f"max(utilization) FILTER (WHERE week = {end_week:d}) AS at_end"),
        )
        .withColumn(
            "end_status", F.when(F.isnotnull("at_end"), capacity.status("at_end"))
        )
        .drop("at_end")
    )


def find_overflow_streaks(loads: DataFrame) -> DataFrame:
    """Each run of consecutive weeks over capacity. A missing week ends a run."""
    return (
        overflows(loads)
        # Weeks and row numbers rise in step within a run, so their difference names it.
        .selectExpr(
            "*", f"bigint(week) - row_number() OVER ({WAREHOUSE_WINDOW}) AS run"
        )
        .groupBy("warehouse", "run")
        .agg(
            F.expr("min(week) AS first_week"),
            F.expr("max(week) AS last_week"),
            F.expr("int(count(*)) AS n_weeks"),
            F.expr("sum(excess_units) AS excess_units"),
            F.expr(_PEAK_WEEK),
            F.expr("max(utilization) AS peak_utilization"),
        )
        .drop("run")
    )


def compute_backlogs(loads: DataFrame) -> DataFrame:
    """Carry the units that a warehouse cannot take into its next week that has a forecast.

    The recursion has a closed form (Lindley, 1952): the backlog is the running excess minus its lowest point.
    """
    return (
        loads.selectExpr(
            "*", f"sum(forecast - capacity) OVER ({_CUMULATIVE_WINDOW}) AS excess"
        )
        .selectExpr(
            "*",
            f"excess - least(0, min(excess) OVER ({_CUMULATIVE_WINDOW})) AS backlog_out",
        )
        .selectExpr(
            "*", f"lag(backlog_out, 1, 0) OVER ({WAREHOUSE_WINDOW}) AS backlog_in"
        )
        .selectExpr(
            "week",
            "warehouse",
            "forecast",
            "backlog_in",
            "int(backlog_in + forecast - backlog_out) AS handled",
            "backlog_out",
        )
    )


def detect_anomalies(
    forecasts: DataFrame, weeks: int = 10, fewest: int = 5, spreads: int = 5
) -> DataFrame:
    """The spikes and drops among forecasts that have at least ``fewest`` others in the ``weeks`` before them.

    ``usual`` is the median of those and ``spread`` their median distance from it, so an earlier anomaly does not
    hide the next. An anomaly is more than ``spreads`` spreads, and more than a fifth, away from usual.
    """
    series = "PARTITION BY warehouse ORDER BY time"
    before = f"{series} RANGE BETWEEN {weeks:d} PRECEDING AND 1 PRECEDING"
    # Lags cut to the number of weeks present are several times faster than a sliding collect_list.
    lags = ", ".join(
        f"coalesce(lag(forecast, {back}) OVER ({series}), 0)"
        for back in range(1, weeks + 1)
    )
    history = f"sort_array(slice(array({lags}), 1, int(count(*) OVER ({before}))))"
    spread = let(
        "distances",
        "sort_array(transform(history, units -> abs(units - usual)))",
        sorted_array_median("distances"),
    )
    return (
        forecasts.selectExpr("*", "bigint(week) AS time")
        .selectExpr("*", f"{history} AS history")
        .withColumn("history", F.expr(pushdown_barrier("history")))
        .selectExpr("*", f"{sorted_array_median('history')} AS usual")
        .filter(f"size(history) >= {fewest:d} AND abs(forecast - usual) > usual / 5")
        .selectExpr("week", "warehouse", "forecast", "usual", f"{spread} AS spread")
        .filter(f"abs(forecast - usual) > {spreads:d} * spread")
        .selectExpr("*", "if(forecast > usual, 'spike', 'drop') AS kind")
    )
