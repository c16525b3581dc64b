"""Definitions and setup for the forecast and knowledge base tables present in every environment."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dockcast.functions.text import quoted
from dockcast.schemas import DOCUMENT_SCHEMA, FORECAST_SCHEMA
from dockcast.session import new_scratch_path
from dockcast.sources.tables import Table, TableSpec
from dockcast.sources.workspace import Store

# Storing each row's revision id lets a merge detect late-arriving revisions.
FORECAST_DATA = TableSpec(
    "forecast_data",
    FORECAST_SCHEMA,
    ("warehouse", "week"),
    hidden={"revision_id": "bigint"},
    order=("week", "warehouse"),
)
# Use zstd: the default, Snappy, only compresses repeated sequences, so it saves nothing on hex ids or digits in text.
KNOWLEDGE_BASE = TableSpec(
    "knowledge_base",
    DOCUMENT_SCHEMA,
    ("id",),
    change_feed=True,
    order=("doc_type", "week", "warehouse"),
    codec="zstd",
)


def bootstrap(store: Store, recreate_documents: bool = False) -> tuple[Table, Table]:
    """Create the schema, the forecast table and the knowledge base if they do not exist.

    Existing rows are preserved, including those in externally created Spark tables, unless ``recreate_documents``
    is set, which clears the knowledge base.
    """
    if recreate_documents:
        store.table(KNOWLEDGE_BASE).clear()
    return store.table(FORECAST_DATA).create(), store.table(KNOWLEDGE_BASE).create()


def create_scratch_schema(spark: SparkSession) -> str:
    """Create an empty schema for plain Spark tables in the scratch directory and return its name."""
    name = f"ordinary_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE SCHEMA {name} LOCATION {quoted(new_scratch_path(spark, 'schema'))}"
    )
    return name


def describe_tables(*tables: Table) -> DataFrame:
    """Return catalog metadata with one row per column, including each table's change feed flag and row count."""
    return reduce(DataFrame.unionByName, map(_describe, tables))


def _describe(table: Table) -> DataFrame:
    df = table.store.spark.table(table.name)
    columns_sql = ", ".join(
        f"({ordinal}, {quoted(name)}, {quoted(data_type)})"
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr("count(*) AS row_count").selectExpr(
        f"{quoted(table.spec.name)} AS table_name",
        f"inline(array({columns_sql})) AS (ordinal, column_name, data_type)",
        f"{table.has_change_feed} AS change_feed",
        "row_count",
    )
