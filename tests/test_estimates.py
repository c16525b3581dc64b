"""Tests that compare sketch-based estimates with exact results."""

import pytest

from dockcast.analytics import network, queries, retrieval
from dockcast.portable_sql import load_statement
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    sql = f"SELECT week, list(utilization ORDER BY utilization) FROM ({load_statement('current_loads')}) GROUP BY week"
    exact = dict(collect_sorted_rows(run_sql(any_dir, sql)))
    estimated = collect_sorted_rows(queries.utilization_quantiles(spark, any_dir))
    assert [row[:2] for row in estimated] == [
        (week, len(values)) for week, values in exact.items()
    ]
    for week, n, *percentiles in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                rank for rank, value in enumerate(exact[week], 1) if value == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_approx_percentiles_are_accurate_for_large_input(spark):
    week_df = spark.range(1, 200_001, numPartitions=16).selectExpr(
        "1 AS week", "double(id) AS utilization"
    )
    estimated = network.utilization_percentiles(week_df).first()
    assert estimated[2:] == pytest.approx(
        (100_000, 180_000, 198_000), abs=0.005 * 200_000
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    exact = collect_sorted_rows(run_sql(any_dir, load_statement("exact_daily_reach")))
    estimated = collect_sorted_rows(queries.retrieval_reach(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    requests = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2026-11-02 23:59:59' AS asked_at",
        "array(struct(1 AS rank, string(id) AS id, string(NULL) AS warehouse)) AS hits",
    )
    assert retrieval.daily_search_metrics(requests).first()[1:] == pytest.approx(
        (200_000, 200_000, 200_000, 0), rel=0.05
    )
