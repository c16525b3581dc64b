"""Ingest forecasts that planners upload as CSV lines of week, warehouse and forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.parsing import parse_csv_fields, parse_unit_count, parse_integer
from dockcast.session import materialize
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store

UPLOAD_COLUMNS = {"week": "int", "warehouse": "string", "forecast": "int"}

UPLOADED_FORECASTS = TableSpec(
    "uploaded_forecasts", UPLOAD_COLUMNS, ("warehouse", "week"), {"line_id": "bigint"}
)
UPLOAD_QUARANTINE = TableSpec(
    "upload_quarantine",
    {"line_id": "bigint", "file_name": "string", "line": "string", "outcome": "string"},
    ("line_id",),
)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the three CSV fields as string columns, all null for a malformed line. Drop headers and blank lines."""
    return (
        lines.filter(f"line NOT IN ('', '{','.join(UPLOAD_COLUMNS)}')")
        .selectExpr("*", f"{parse_csv_fields('line', len(UPLOAD_COLUMNS))} AS fields")
        .selectExpr(
            *lines.columns,
            *(
                f"fields[{index}] AS {name}"
                for index, name in enumerate(UPLOAD_COLUMNS)
            ),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields. For an invalid line they are null, and ``defect`` holds the first validation error."""
    typed_df = split_lines(lines).withColumns(
        {
            "week": F.expr(parse_integer("week")),
            "forecast": F.expr(parse_unit_count("forecast")),
        }
    )
    defect_expr = """CASE WHEN warehouse IS NULL THEN 'malformed'
                     WHEN week IS NULL THEN 'bad_week'
                     WHEN warehouse = '' THEN 'no_warehouse'
                     WHEN forecast IS NULL THEN 'bad_forecast' END"""
    return typed_df.selectExpr("*", f"{defect_expr} AS defect").selectExpr(
        *lines.columns,
        "defect",
        *(f"if(defect IS NULL, {name}, NULL) AS {name}" for name in UPLOAD_COLUMNS),
    )


def load_uploads(store: Store, lines: DataFrame) -> DataFrame:
    """Store the latest valid line per warehouse-week, quarantine invalid lines, and return each line's outcome.

    Both tables are replaced, so the load is idempotent.
    """
    parsed_df = materialize(parse_lines(lines))
    table = store.table(UPLOADED_FORECASTS)
    table.replace(
        parsed_df.filter("defect IS NULL")
        .groupBy("warehouse", "week")
        .agg(
            F.expr("max_by(forecast, line_id) AS forecast"),
            F.expr("max(line_id) AS line_id"),
        )
    )
    store.table(UPLOAD_QUARANTINE).replace(
        parsed_df.filter("defect IS NOT NULL").withColumnRenamed("defect", "outcome")
    )
    loaded_df = table.entries().selectExpr("line_id", "'loaded' AS loaded")
    return parsed_df.join(loaded_df, "line_id", "left").selectExpr(
        "line_id",
        "file_name",
        "coalesce(defect, loaded, 'superseded') AS outcome",
        *UPLOAD_COLUMNS,
    )
