"""File exports for consumers outside Spark."""

from pyspark.sql import DataFrame

from dockcast.operators.forecasts import FORECAST_KEY
from dockcast.operators.skew import with_row_number


def export_sorted(forecasts: DataFrame, output_dir: str) -> DataFrame:
    """Write the forecasts to a new directory, sorted by warehouse and week, and read them back.

    Reading the files in name order preserves the sort order. ``ordinal`` is the 1-based row number.
    """
    numbered_df = with_row_number(
        forecasts.select(*FORECAST_KEY, "forecast"), FORECAST_KEY, "ordinal"
    )
    numbered_df.write.parquet(output_dir)
    return forecasts.sparkSession.read.schema(numbered_df.schema).parquet(output_dir)
