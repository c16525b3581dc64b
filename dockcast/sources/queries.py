"""Predefined queries that load, decode and export the input tables in ``data_dir``.

Queries that write data use a fresh workspace and return the result read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators.forecasts import get_latest_revisions
from dockcast.operators.queries import current_forecasts
from dockcast.operators.scenarios import apply_scenarios
from dockcast.plans.refresh import store_documents, store_forecasts
from dockcast.schemas import HIT_COLUMNS
from dockcast.session import new_scratch_path, materialize
from dockcast.sources import catalog, export, imports, search_log, uploads
from dockcast.sources.inputs import conform, read_input, read_inputs
from dockcast.sources.tables import Table
from dockcast.sources.workspace import Workspace


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an environment, load the document snapshot, rerun the bootstrap, and describe the tables."""
    store = Workspace.fresh(spark).store()
    _, documents = catalog.bootstrap(store)
    documents.replace(read_input(spark, data_dir, "kb_documents"))
    return catalog.describe_tables(*catalog.bootstrap(store))


def adopt_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adopt pre-existing catalog tables, replace them, and return each table's weekly totals before and after."""
    revisions, capacities, rules = read_inputs(
        spark, data_dir, "forecasts", "capacities", "scenario_rules"
    )
    schema = catalog.create_scratch_schema(spark)
    revisions.write.saveAsTable(f"{schema}.{catalog.FORECAST_DATA.name}")
    read_input(spark, data_dir, "kb_documents").write.saveAsTable(
        f"{schema}.{catalog.KNOWLEDGE_BASE.name}"
    )

    store = Workspace.fresh(spark, dev=schema).store("dev")
    forecasts, documents = catalog.bootstrap(store)

    def compute_totals(stage: str) -> DataFrame:
        return _compute_weekly_totals(stage, forecasts, "forecast").union(
            _compute_weekly_totals(stage, documents, "length(text)")
        )

    adopted_totals = materialize(compute_totals("adopted"))
    store_forecasts(
        store, apply_scenarios(get_latest_revisions(revisions), rules), capacities
    )
    store_documents(store)
    return adopted_totals.union(compute_totals("refreshed"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the document snapshot as the knowledge base and read three of its columns by table name."""
    table = Workspace.fresh(spark).store().table(catalog.KNOWLEDGE_BASE)
    table.replace(read_input(spark, data_dir, "kb_documents"))
    return spark.table(table.name).select("doc_type", "week", "text")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string fields of the uploaded lines to the forecast types. Invalid values become null."""
    raw_df = uploads.split_lines(read_input(spark, data_dir, "forecast_uploads"))
    return conform(
        raw_df, {"line_id": "bigint", **uploads.UPLOAD_COLUMNS}, lenient=True
    )


def load_forecast_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV lines and return the outcome of each line."""
    return uploads.load_uploads(
        Workspace.fresh(spark).store(), read_input(spark, data_dir, "forecast_uploads")
    )


def import_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON documents into the knowledge base and return the outcome of each import."""
    return imports.load_imports(
        Workspace.fresh(spark).store(), read_input(spark, data_dir, "document_imports")
    )


def rank_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per hit of every logged search."""
    hits = search_log.decode_hits(read_input(spark, data_dir, "search_log"))
    return hits.select("request_id", "rank", "score", *HIT_COLUMNS)


def sort_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all current forecasts with row numbers, sorted by warehouse and week."""
    return export.export_sorted(
        current_forecasts(spark, data_dir), new_scratch_path(spark, "sorted-forecasts")
    )


def _compute_weekly_totals(stage: str, table: Table, value_expr: str) -> DataFrame:
    df = table.store.spark.table(table.name)
    totals = df.groupBy("week").agg(
        F.expr("count(*) AS n_rows"), F.expr(f"coalesce(sum({value_expr}), 0) AS total")
    )
    return totals.selectExpr(
        f"'{stage}' AS stage", f"'{table.spec.name}' AS table_name", "*"
    ).withColumns(
        {"column_names": F.lit(df.columns), "change_feed": F.lit(table.has_change_feed)}
    )
