"""Input tables: one Parquet file or directory ``<name>.parquet`` per table, read with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.parsing import parse_integer
from dockcast.schemas import INPUT_SCHEMAS, Columns, to_ddl

# Maximum number of bytes that one micro-batch reads from a backlog.
BATCH_BYTES = 64 * 2**30


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in table_names]


def stream_inbox(
    spark: SparkSession, inbox_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory, using the schema of the input table ``table_name``."""
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox_dir)
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream."""
    # A plain path must be a directory; a glob can also match a single file.
    return stream_inbox(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)


def conform(df: DataFrame, columns: Columns, lenient: bool = False) -> DataFrame:
    """Select, order and cast columns to a schema.

    A value that cannot be cast raises an error, or becomes null if ``lenient``. Lenient casting also accepts
    spreadsheet-style integers, such as ``' 31.0 '``.
    """
    source_types = dict(df.dtypes) if lenient else {}

    def build_cast_expr(name: str, data_type: str) -> str:
        if (source_types.get(name), data_type) == ("string", "int"):
            return parse_integer(f"`{name}`")
        return f"{'try_cast' if lenient else 'cast'}(`{name}` AS {data_type})"

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, data_type)} AS `{name}`"
            for name, data_type in columns.items()
        )
    )
