"""Cluster warehouses by seasonal profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.weeks import WEEKS_PER_YEAR, week_of_year
from dockcast.session import checkpoint, materialize_measured

QUARTERS = ("q1", "q2", "q3", "q4")

_PROFILES_PER_TASK = 500_000


def build_quarterly_profiles(forecasts_df: DataFrame) -> DataFrame:
    """Divide each warehouse's quarterly median forecasts by its overall median, dropping incomplete profiles."""
    ratios = (
        F.expr(
            f"try_divide(median(forecast) FILTER (WHERE quarter = {index}), median(forecast)) AS {name}"
        )
        for index, name in enumerate(QUARTERS)
    )
    # Partial aggregation does not shrink the data for medians, so shuffle the raw rows instead.
    return (
        forecasts_df.repartition("warehouse")
        .withColumn("week", week_of_year())
        .selectExpr("*", f"(week - 1) div {WEEKS_PER_YEAR // len(QUARTERS)} AS quarter")
        .groupBy("warehouse")
        .agg(*ratios)
        .dropna()
    )


def segment(forecasts_df: DataFrame, n_segments: int = 4, seed: int = 42) -> DataFrame:
    """Return the quarterly profiles with a ``segment`` assigned by k-means."""
    profile = f"struct({', '.join(QUARTERS)})"
    profiles_df, metrics = materialize_measured(
        build_quarterly_profiles(forecasts_df),
        differ=f"min({profile}) != max({profile})",
    )
    if not metrics["differ"]:
        return profiles_df.withColumn("segment", F.lit(0))
    # K-means initialization samples rows by position, so make the partitioning and row order deterministic.
    sorted_df = profiles_df.repartition(
        metrics["rows"] // _PROFILES_PER_TASK + 2, "warehouse"
    ).sortWithinPartitions("warehouse")
    features_df = checkpoint(
        sorted_df.withColumn("features", array_to_vector(F.array(*QUARTERS)))
    )
    model = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
