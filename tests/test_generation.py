import numpy as np
import pytest

from dockcast.functions.weeks import Calendar
from dockcast.operators.generation import (
    CAPACITY_RANGES,
    DemandConfig,
    draw_capacities,
    draw_forecasts,
)
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def warehouses(spark):
    tier_expr = "array('large', 'medium', 'small', 'Large', NULL)[id % 5] AS tier"
    return spark.range(20_000).selectExpr("'Site ' || id AS warehouse", tier_expr)


def test_capacities_are_uniform_within_their_tier(warehouses):
    capacities_pdf = draw_capacities(warehouses).toPandas()
    tiers = capacities_pdf.tier.where(
        capacities_pdf.tier.isin(["large", "medium"]), "small"
    )
    for tier, (low, high) in CAPACITY_RANGES.items():
        values = capacities_pdf.capacity[tiers == tier]
        sqrt_n = np.sqrt(len(values))
        assert values.between(low, high).all()
        assert abs(values.mean() - (low + high) / 2) < 1.5 * (high - low) / sqrt_n
        assert (
            np.abs(np.histogram(values, 4, (low, high))[0] - len(values) / 4).max()
            < 2.5 * sqrt_n
        )


def test_capacity_bounds_are_inclusive(warehouses):
    capacities_df = draw_capacities(
        warehouses, ranges=dict.fromkeys(CAPACITY_RANGES, (7, 9))
    )
    assert collect_sorted_rows(capacities_df.select("capacity").distinct()) == [
        (7,),
        (8,),
        (9,),
    ]


def test_forecasts_are_base_plus_seasonality_plus_independent_noise(warehouses):
    forecasts_pdf = draw_forecasts(warehouses).toArrow().to_pandas()
    forecasts_pdf["noise"] = (
        forecasts_pdf.forecast
        - forecasts_pdf.base
        - 15_000 * np.sin(2 * np.pi * forecasts_pdf.week / 52)
    )
    tolerance = 10 + 40_000 / np.sqrt(len(forecasts_pdf))
    assert forecasts_pdf.base.between(60_000, 100_000).all()
    assert (forecasts_pdf.groupby("warehouse").base.nunique() == 1).all()
    assert abs(forecasts_pdf.base.mean() - 80_000) < 60_000 / np.sqrt(20_000)
    assert (
        abs(forecasts_pdf.noise.mean()) < tolerance
        and abs(forecasts_pdf.noise.std() - 8_000) < tolerance
    )
    assert (forecasts_pdf.noise.abs() < 8_000).mean() == pytest.approx(
        0.6827, abs=0.005
    )
    noise_by_week = forecasts_pdf.pivot(
        index="warehouse", columns="week", values="noise"
    )
    assert list(noise_by_week.columns) == list(range(43, 53))
    assert np.abs(noise_by_week.corr().to_numpy() - np.eye(10)).max() < 0.03


def test_forecasts_are_clipped_to_lower_bound(warehouses):
    forecasts_df = draw_forecasts(
        warehouses, Calendar(39, 1), demand=DemandConfig(noise_sd=50_000)
    )
    assert forecasts_df.selectExpr("min(forecast)").first()[0] == 20_000


@pytest.mark.parametrize("draw", [draw_capacities, draw_forecasts])
def test_sampling_depends_on_seed_but_not_on_partitioning(warehouses, draw):
    subset_df = warehouses.where("warehouse LIKE 'Site 77%'")
    assert collect_sorted_rows(draw(subset_df)) == collect_sorted_rows(
        draw(subset_df.repartition(5))
    )
    assert collect_sorted_rows(draw(subset_df)) != collect_sorted_rows(
        draw(subset_df, seed=-43)
    )
