"""Column expressions for capacity utilization and week-over-week forecast change."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Utilization and week-over-week change thresholds. All are exclusive and apply to unrounded values.
CRITICAL_THRESHOLD = 1.1
OVER_CAPACITY_THRESHOLD = 1.0
NEAR_CAPACITY_THRESHOLD = 0.9
UNDERUTILIZED_THRESHOLD = 0.7
TREND_THRESHOLD = 0.2


def utilization(
    forecast_col: str = "forecast", capacity_col: str = "capacity"
) -> Column:
    """Return the forecast divided by capacity, or null if capacity is zero."""
    return F.expr(f"try_divide({forecast_col}, {capacity_col})")


def change(
    forecast_col: str = "forecast", previous_col: str = "prev_forecast"
) -> Column:
    """Return the fractional change from the previous forecast, or null if that forecast is null or zero."""
    return F.expr(
        f"try_divide(bigint({forecast_col}) - {previous_col}, {previous_col})"
    )


def status(utilization_col: str = "utilization") -> Column:
    """Classify utilization as ``critical_overflow``, ``overflow``, ``high`` or ``normal``. Null maps to ``normal``."""
    return F.expr(
        f"""CASE WHEN {utilization_col} > {CRITICAL_THRESHOLD}D THEN 'critical_overflow'
                 WHEN {utilization_col} > {OVER_CAPACITY_THRESHOLD}D THEN 'overflow'
                 WHEN {utilization_col} > {NEAR_CAPACITY_THRESHOLD}D THEN 'high'
                 ELSE 'normal' END"""
    )


def band(utilization_col: str = "utilization") -> Column:
    """Classify utilization as ``over``, ``near`` or ``under``. Return null if it is null or in the normal range."""
    return F.expr(
        f"""CASE WHEN {utilization_col} > {OVER_CAPACITY_THRESHOLD}D THEN 'over'
                 WHEN {utilization_col} > {NEAR_CAPACITY_THRESHOLD}D THEN 'near'
                 WHEN {utilization_col} < {UNDERUTILIZED_THRESHOLD}D THEN 'under' END"""
    )


def band_counts() -> list[Column]:
    """Return the aggregates ``n_over``, ``n_near`` and ``n_under``, which count rows by their ``band`` column."""
    return [
        F.expr(f"count_if(band = '{name}') AS n_{name}")
        for name in ("over", "near", "under")
    ]


def trend(change_col: str = "change_pct") -> Column:
    """Classify the change as ``increase``, ``decrease`` or ``stable``. Return null if the change is null."""
    return F.expr(f"""CASE WHEN {change_col} > {TREND_THRESHOLD}D THEN 'increase'
                 WHEN {change_col} < -{TREND_THRESHOLD}D THEN 'decrease'
                 WHEN {change_col} IS NOT NULL THEN 'stable' END""")


def normalize_tier(tier_col: str = "tier") -> Column:
    """Keep exact matches of ``large`` and ``medium``, and map any other value to ``small``."""
    return F.expr(f"if({tier_col} IN ('large', 'medium'), {tier_col}, 'small')")
