"""Predefined queries that fit models on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.analytics.queries import current_loads
from dockcast.models import risk, seasonal, segments
from dockcast.operators.queries import current_forecasts


def fit_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each warehouse's baseline, annual sinusoid and noise, using the same model as the forecast generator."""
    return seasonal.fit_annual_sinusoids(current_forecasts(spark, data_dir))


def project_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each warehouse's volume for the next ten weeks and backtest on the last ten."""
    return seasonal.project_forecasts(current_forecasts(spark, data_dir))


def overflow_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the one-week-ahead overflow probability for each of the last ten weeks."""
    return risk.predict_overflow_risk(current_loads(spark, data_dir))


def warehouse_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster warehouses into four segments by seasonal profile."""
    return segments.segment(current_forecasts(spark, data_dir))
