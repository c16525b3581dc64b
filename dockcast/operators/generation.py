"""Generate synthetic warehouse capacities and forecasts for environments without a real feed.

Every value is a deterministic function of the seed and the row key, so generation needs no shuffle and
produces the same rows regardless of partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.capacity import normalize_tier
from dockcast.functions.draws import standard_normal, uniform_integer
from dockcast.functions.weeks import Calendar, annual_sinusoid

DEFAULT_SEED = 42

# Minimum and maximum weekly capacity of each tier, in units.
CAPACITY_RANGES = {
    "large": (110_000, 140_000),
    "medium": (90_000, 110_000),
    "small": (70_000, 95_000),
}


@dataclass(frozen=True)
class DemandConfig:
    """Parameters for synthetic weekly demand, in units."""

    lowest_base: int = 60_000
    highest_base: int = 100_000
    amplitude: float = 15_000
    noise_sd: float = 8_000
    floor: int = 20_000


def draw_capacities(
    warehouses: DataFrame,
    seed: int = DEFAULT_SEED,
    ranges: Mapping[str, tuple[int, int]] = CAPACITY_RANGES,
) -> DataFrame:
    """Add a ``capacity`` drawn uniformly from the range of the warehouse's tier."""
    bounds_sql = ", ".join(
        f"'{tier}', array({low:d}, {high:d})" for tier, (low, high) in ranges.items()
    )
    return (
        warehouses.withColumn(
            "bounds", F.element_at(F.expr(f"map({bounds_sql})"), normalize_tier())
        )
        .withColumn(
            "capacity",
            uniform_integer("bounds[0]", "bounds[1]", seed, "capacity", "warehouse"),
        )
        .drop("bounds")
    )


def draw_forecasts(
    warehouses: DataFrame,
    calendar: Calendar = Calendar(),
    seed: int = DEFAULT_SEED,
    demand: DemandConfig = DemandConfig(),
) -> DataFrame:
    """Generate a forecast per warehouse and calendar week from a ``base`` level, annual seasonality and noise."""
    components = {
        "base": uniform_integer(
            str(demand.lowest_base), str(demand.highest_base), seed, "base", "warehouse"
        ),
        "wave": annual_sinusoid(),
        "noise": standard_normal(seed, "noise", "warehouse", "week"),
    }
    demand_expr = f"base + {demand.amplitude}D * wave + {demand.noise_sd}D * noise"
    return (
        warehouses.withColumn("week", calendar.each_week())
        .withColumns(components)
        .selectExpr(
            "week",
            "warehouse",
            "base",
            f"int(greatest({demand_expr}, {demand.floor}D)) AS forecast",
        )
    )
