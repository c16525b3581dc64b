"""Tests that evaluate the trained models on held-out weeks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.models import queries, risk, seasonal, segments
from dockcast.operators.forecasts import compute_loads
from dockcast.operators.queries import current_forecasts
from dockcast.portable_sql import load_statement
from dockcast.sources.inputs import read_input
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows, run_sql

FORECAST_COLUMNS = {"warehouse": "string", "week": "int", "forecast": "int"}


def perturb_forecasts_after(forecasts_df, week):
    return forecasts_df.withColumn(
        "forecast", F.expr(f"if(week > {week}, 7, forecast)")
    )


def test_projections_outperform_naive_baseline(spark, data_dir):
    current_pdf = (
        run_sql(data_dir, load_statement("current_forecasts"))
        .to_pandas()
        .sort_values("week")
    )
    history = current_pdf[current_pdf.week <= 42].groupby("warehouse").forecast
    last_observed = history.last()[history.size() >= 52]
    projected_pdf = (
        queries.project_volumes(spark, data_dir)
        .toPandas()
        .merge(current_pdf, how="left")
    )
    assert sorted(zip(projected_pdf.warehouse, projected_pdf.week)) == [
        (w, week) for w in last_observed.index for week in range(43, 63)
    ]
    assert ((projected_pdf.phase == "backtest") == (projected_pdf.week <= 52)).all()
    assert projected_pdf.actual.astype(float).equals(
        projected_pdf.forecast.astype(float)
    )
    assert (
        np.isfinite(projected_pdf.predicted).all()
        and (projected_pdf.predicted >= 0).all()
    )
    backtest_pdf = projected_pdf[projected_pdf.phase == "backtest"]
    naive_error = (
        (backtest_pdf.actual - backtest_pdf.warehouse.map(last_observed)).abs().median()
    )
    assert (
        backtest_pdf.actual - backtest_pdf.predicted
    ).abs().median() <= 0.85 * naive_error


@pytest.mark.parametrize("phase, known", [("backtest", 42), ("outlook", 52)])
def test_projections_do_not_leak_future_data(spark, data_dir, phase, known):
    def predict(forecasts_df):
        return (
            seasonal.project_forecasts(forecasts_df)
            .where(f"phase = '{phase}'")
            .drop("actual")
        )

    current_df = current_forecasts(spark, data_dir)
    assert_same_rows(
        predict(perturb_forecasts_after(current_df, known)), predict(current_df)
    )


def test_projections_for_idle_closed_and_doubling_warehouses(spark):
    rows = [("idle", week, 0) for week in range(-51, 53)] + [
        ("closed", week, 9) for week in range(-300, -200)
    ]
    rows += [
        ("doubling", week, 200 if week > 0 else 100) for week in range(-51, 53)
    ] + [("new", 42, 5)]
    projected_df = seasonal.project_forecasts(
        create_df(spark, FORECAST_COLUMNS, rows)
    ).where("week IN (45, 57)")
    assert collect_sorted_rows(projected_df.select("warehouse", "predicted")) == [
        *[("closed", 9)] * 2,
        ("doubling", 200),
        ("doubling", 400),
        *[("idle", 0)] * 2,
    ]


def test_risk_model_meets_auc_and_brier_score_thresholds(spark, data_dir):
    predictions = queries.overflow_risk_model(spark, data_dir).toArrow()
    labels_sql = f"""WITH l AS ({load_statement("current_loads")})
                SELECT a.warehouse, a.week, a.forecast > a.capacity AS overflowed
                FROM l a JOIN l b ON b.warehouse = a.warehouse AND b.week = a.week - 1
                WHERE a.week BETWEEN 43 AND 52"""
    assert_same_rows(predictions.drop_columns("risk"), run_sql(data_dir, labels_sql))
    predictions = predictions.to_pandas()
    n_positive = predictions.overflowed.sum()
    n_negative = (~predictions.overflowed).sum()
    roc_auc = (
        predictions.risk.rank()[predictions.overflowed].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert predictions.risk.between(0, 1).all()
    assert roc_auc >= 0.85
    assert (
        (predictions.risk - predictions.overflowed) ** 2
    ).mean() <= 0.7 * predictions.overflowed.var(ddof=0)


def test_risk_depends_only_on_earlier_weeks(spark, data_dir):
    def predict_risk(forecasts_df):
        predictions_df = risk.predict_overflow_risk(
            compute_loads(forecasts_df, read_input(spark, data_dir, "capacities"))
        )
        return predictions_df.where("week <= 45").drop("overflowed")

    current_df = current_forecasts(spark, data_dir)
    assert_same_rows(
        predict_risk(perturb_forecasts_after(current_df, 44).repartition(3)),
        predict_risk(current_df),
    )


def test_risk_falls_back_to_smoothed_base_rate_without_past_overflows(spark):
    forecasts_df = create_df(
        spark,
        FORECAST_COLUMNS,
        [("A", week, 5) for week in range(34, 43)] + [("A", 43, 50)],
    )
    assert collect_sorted_rows(
        risk.predict_overflow_risk(
            compute_loads(forecasts_df, create_df(spark, "capacities", [("A", 10)]))
        )
    ) == [("A", 43, True, 0.1)]


def test_segments_are_deterministic_with_low_within_cluster_variance(spark, data_dir):
    assignments = queries.warehouse_segments(spark, data_dir).toArrow()
    ratio_exprs = ", ".join(
        f"median(forecast::DOUBLE) FILTER ((week % 52 + 103) % 52 // 13 = {n}) / median(forecast::DOUBLE) AS q{n + 1}"
        for n in range(4)
    )
    profiles_sql = f"""SELECT warehouse, {ratio_exprs} FROM ({load_statement("current_forecasts")})
                 GROUP BY warehouse HAVING median(forecast) > 0 AND q1 + q2 + q3 + q4 IS NOT NULL"""
    assert_same_rows(
        assignments.drop_columns("segment"), run_sql(data_dir, profiles_sql)
    )
    assert_same_rows(
        segments.segment(current_forecasts(spark, data_dir).repartition(5)), assignments
    )

    assignments = assignments.to_pandas()
    points = assignments[list(segments.QUARTERS)]
    centroids = points.groupby(assignments.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments.segment)
    ]
    assert set(assignments.segment) <= {0, 1, 2, 3}
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_warehouses_than_segments(spark):
    forecasts_df = create_df(
        spark,
        FORECAST_COLUMNS,
        [
            (name, week, units)
            for name, units in (("A", 5), ("idle", 0))
            for week in range(52)
        ],
    )
    assert collect_sorted_rows(segments.segment(forecasts_df)) == [("A", 1, 1, 1, 1, 0)]
