"""Predict the probability that a warehouse exceeds capacity next week, using logistic regression on its history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.weeks import WEEKS_PER_YEAR, Calendar
from dockcast.session import materialize_measured

FEATURES = (
    "last_week",
    "last_month",
    "last_quarter",
    "recent_overflows",
    "seasonal_step",
)


def build_risk_features(loads_df: DataFrame) -> DataFrame:
    """Build lag features and the ``overflowed`` label for forecasts that have data for the previous week.

    Utilization is clipped and log-transformed so that outages and data entry errors do not dominate.
    """

    def rolling_mean(expr: str, max_lag: int, min_lag: int = 1) -> str:
        frame = f"RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
        return f"avg({expr}) OVER (PARTITION BY warehouse ORDER BY time {frame})"

    year = WEEKS_PER_YEAR
    return (
        loads_df.selectExpr(
            "warehouse",
            "week",
            "bigint(week) AS time",
            "forecast > capacity AS overflowed",
            "ln(least(greatest(utilization, 0.5D), 1.5D)) AS level",
        )
        .selectExpr(
            "warehouse",
            "week",
            "overflowed",
            f"{rolling_mean('level', 1)} AS last_week",
            f"{rolling_mean('level', 4)} AS last_month",
            f"{rolling_mean('level', 13)} AS last_quarter",
            f"{rolling_mean('int(overflowed)', 13)} AS recent_overflows",
            # Difference between the same period last year and the quarter preceding it.
            f"coalesce({rolling_mean('level', year + 2, year - 2)} - {rolling_mean('level', year + 13, year + 1)}, 0) AS seasonal_step",
        )
        .filter("last_week IS NOT NULL")
    )


def predict_overflow_risk(
    loads_df: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Train on the weeks before the calendar range and score each row within it with a ``risk`` from 0 to 1."""
    train_filter = f"week < {calendar.first_week}"
    features_df, metrics = materialize_measured(
        build_risk_features(loads_df.filter(f"week <= {calendar.end_week}")),
        cases=f"count_if({train_filter})",
        overflows=f"count_if({train_filter} AND overflowed)",
    )
    if 0 < metrics["overflows"] < metrics["cases"]:
        train_df = features_df.filter(train_filter).select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.expr("double(overflowed) AS label"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=30).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        terms = " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(weights, FEATURES)
        )
        risk = f"1 / (1 + exp(-({model.intercept!r}D + {terms})))"
    else:
        # A classifier needs both classes in the training data, so fall back to the Laplace-smoothed base rate.
        risk = f"{(metrics['overflows'] + 1) / (metrics['cases'] + 2)!r}D"
    return features_df.filter(calendar.covers()).selectExpr(
        "warehouse", "week", "overflowed", f"round({risk}, 6) AS risk"
    )
