"""Apply what-if rules, each of which multiplies the forecast for one warehouse and week by a factor.

Rules for the same forecast apply in ``rule_id`` order and the result is truncated after each, so the factors cannot
be premultiplied. Only rule IDs and factors are collected per forecast, then folded in the JVM with ``aggregate``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.weeks import END_WEEK
from dockcast.operators.forecasts import FORECAST_KEY

MAX_UNITS = 2**31 - 1


def apply_scenarios(
    forecasts: DataFrame, rules: DataFrame, end_week: int = END_WEEK
) -> DataFrame:
    """Apply all rules together, keeping every row and adding ``base_forecast`` and ``rules_applied``.

    A rule's ``week_offset`` is relative to ``end_week``. Rules whose factor is negative or not finite are ignored.
    """
    return _apply_rule_chains(
        forecasts, _filter_valid_rules(rules, end_week), FORECAST_KEY, "left"
    )


def apply_each_scenario(
    forecasts: DataFrame, rules: DataFrame, end_week: int = END_WEEK
) -> DataFrame:
    """Apply each named scenario independently, returning one row per ``scenario`` and affected forecast."""
    scenario_rules = _filter_valid_rules(rules, end_week).filter("scenario IS NOT NULL")
    return _apply_rule_chains(
        forecasts, scenario_rules, [*FORECAST_KEY, "scenario"], "inner"
    )


def _filter_valid_rules(rules: DataFrame, end_week: int) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return rules.withColumn(
        "week", F.expr(f"try_add({end_week:d}, week_offset)")
    ).filter(
        "warehouse IS NOT NULL AND week IS NOT NULL AND factor >= 0 AND factor < double('Infinity')"
    )


def _apply_rule_chains(
    forecasts: DataFrame, rules: DataFrame, group_keys: Sequence[str], how: str
) -> DataFrame:
    """Group the rules by ``group_keys`` and apply each group to its forecast in ``rule_id`` order."""
    factors = rules.groupBy(*group_keys).agg(
        F.expr("sort_array(collect_list(struct(rule_id, factor))).factor AS factors")
    )
    apply_factor_sql = (
        f"(units, factor) -> int(least(units * double(factor), {MAX_UNITS}D))"
    )
    return (
        forecasts.withColumnRenamed("forecast", "base_forecast")
        .join(factors, FORECAST_KEY, how)
        .selectExpr(
            "* EXCEPT (factors)",
            f"coalesce(aggregate(factors, base_forecast, {apply_factor_sql}), base_forecast) AS forecast",
            "coalesce(array_size(factors), 0) AS rules_applied",
        )
    )
