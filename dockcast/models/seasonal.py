"""Annual seasonality per warehouse: sinusoidal regression and year-over-year projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.arrays import array_median
from dockcast.functions.weeks import END_WEEK, WEEKS_PER_YEAR, annual_sinusoid

# Projection windows, in weeks: the half-width of the seasonal window and the lookback for the growth factor.
_SEASON_RADIUS = 3
_GROWTH_WEEKS = 42


def fit_annual_sinusoids(
    forecasts_df: DataFrame, min_weeks_of_year: int = 10
) -> DataFrame:
    """Fit each warehouse's annual sinusoid by least squares, returning ``base``, ``amplitude`` and residual noise.

    The noise is computed directly from the residuals, because the sum-of-squares shortcut suffers catastrophic
    cancellation when volumes are large and the fit is good.
    """
    fitted_df = forecasts_df.withColumn("wave", annual_sinusoid()).selectExpr(
        "*",
        "regr_intercept(forecast, wave) OVER (PARTITION BY warehouse) AS base",
        "regr_slope(forecast, wave) OVER (PARTITION BY warehouse) AS amplitude",
    )
    return (
        fitted_df.groupBy("warehouse")
        .agg(
            F.expr("count(*) AS n_weeks"),
            F.expr("max(base) AS base"),
            F.expr("max(amplitude) AS amplitude"),
            F.expr(
                "sqrt(try_divide(sum(pow(forecast - base - amplitude * wave, 2)), count(*) - 2)) AS noise_sd"
            ),
            F.expr(
                f"bit_count(bit_or(shiftleft(1L, pmod(week, {WEEKS_PER_YEAR})))) AS weeks_of_year"
            ),
        )
        .filter(f"weeks_of_year >= {min_weeks_of_year:d}")
        .drop("weeks_of_year")
    )


def project_forecasts(
    forecasts_df: DataFrame, end_week: int = END_WEEK, horizon: int = 10
) -> DataFrame:
    """Project the ``horizon`` weeks after ``end_week`` (``outlook``) and those ending at it (``backtest``).

    Each prediction is the median of the same period last year, multiplied by the median year-over-year growth.
    Medians are robust to spikes and outages. Each phase uses only data from before its prediction window, and
    warehouses need at least a year's worth of forecasts before the backtest to be included.
    """
    if not 1 <= horizon <= WEEKS_PER_YEAR - _SEASON_RADIUS:
        raise ValueError(
            f"The horizon must be from 1 to {WEEKS_PER_YEAR - _SEASON_RADIUS} weeks, not {horizon}."
        )
    cutoff = end_week - horizon
    week_filter = f"week > {cutoff - _GROWTH_WEEKS - WEEKS_PER_YEAR} AND week <= {end_week + horizon}"
    series_df = (
        forecasts_df.repartition("warehouse")
        .groupBy("warehouse")
        .agg(
            F.expr(f"count_if(week <= {cutoff}) AS n_weeks"),
            F.expr(f"median(forecast) FILTER (WHERE week <= {cutoff}) AS usual"),
            F.expr(
                f"map_from_entries(collect_list(struct(week, forecast)) FILTER (WHERE {week_filter})) AS units"
            ),
        )
        .filter(f"n_weeks >= {WEEKS_PER_YEAR}")
    )
    yoy_growth = array_median(
        f"""transform(sequence(known - {_GROWTH_WEEKS - 1}, known),
                      w -> try_divide(units[w], units[w - {WEEKS_PER_YEAR}]))"""
    )
    baseline = array_median(
        f"transform(sequence(week - {_SEASON_RADIUS}, week + {_SEASON_RADIUS}), w -> units[w - {WEEKS_PER_YEAR}])"
    )
    return (
        series_df.selectExpr(
            "*",
            f"stack(2, 'backtest', {cutoff}, 'outlook', {end_week:d}) AS (phase, known)",
        )
        .selectExpr("*", f"coalesce({yoy_growth}, 1D) AS growth")
        .selectExpr("*", f"explode(sequence(known + 1, known + {horizon:d})) AS week")
        .selectExpr(
            "warehouse",
            "week",
            "phase",
            "units[week] AS actual",
            f"coalesce({baseline} * growth, usual) AS predicted",
        )
    )
