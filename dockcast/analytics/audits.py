"""Data quality and consistency checks for the forecast feed, document store and precomputed vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.embeddings import PRECOMPUTED_DIMENSION, vector_validation_error
from dockcast.operators.documents import WAREHOUSE_TYPE
from dockcast.operators.forecasts import (
    FORECAST_KEY,
    WAREHOUSE_WINDOW,
    filter_valid_revisions,
)
from dockcast.schemas import INPUT_SCHEMAS
from dockcast.session import materialize
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store

FEED_QUARANTINE = TableSpec(
    "forecast_quarantine",
    {**INPUT_SCHEMAS["forecasts"], "outcome": "string"},
    ("revision_id",),
)


def audit_feed(store: Store, feed: DataFrame, capacities: DataFrame) -> DataFrame:
    """Count feed rows by outcome, and quarantine those that are invalid or have no matching capacity."""
    defect_expr = """CASE WHEN warehouse IS NULL THEN 'no_warehouse'
                     WHEN week IS NULL THEN 'no_week'
                     WHEN forecast IS NULL OR forecast < 0 THEN 'bad_forecast' END AS defect"""
    # Reduce each valid warehouse-week to its latest revision plus row counts; keep one row per invalid revision.
    deduplicated = (
        feed.groupBy(*INPUT_SCHEMAS["forecasts"])
        .count()
        .selectExpr("*", defect_expr)
        .groupBy(
            *FORECAST_KEY,
            "defect",
            F.expr("if(defect IS NULL, NULL, revision_id) AS defective_revision"),
        )
        .agg(
            *(
                F.expr(f"max_by({name}, revision_id) AS {name}")
                for name in ("revision_id", "forecast", "issued_at")
            ),
            F.expr("sum(count - 1) AS n_repeated"),
            F.expr("count(*) - 1 AS n_superseded"),
        )
    )
    valid_warehouses = capacities.filter("capacity >= 0").selectExpr(
        "warehouse", "'used' AS used"
    )
    classified = materialize(
        deduplicated.join(valid_warehouses, "warehouse", "left").selectExpr(
            *INPUT_SCHEMAS["forecasts"],
            "n_repeated",
            "n_superseded",
            "coalesce(defect, used, 'no_capacity') AS outcome",
        )
    )
    store.table(FEED_QUARANTINE).replace(classified.filter("outcome != 'used'"))
    unpivot_expr = "stack(3, outcome, 1L, 'repeated', n_repeated, 'superseded', n_superseded) AS (outcome, n)"
    return (
        classified.selectExpr("warehouse", unpivot_expr)
        .filter("n > 0")
        .groupBy("outcome")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(DISTINCT warehouse) AS n_warehouses"),
        )
    )


def find_forecast_gaps(forecasts: DataFrame) -> DataFrame:
    """Return each range of missing weeks between a warehouse's first and last forecast."""
    return (
        forecasts.selectExpr(
            "warehouse", "week", f"lag(week) OVER ({WAREHOUSE_WINDOW}) AS before"
        )
        .filter("before < week - 1L")
        .selectExpr(
            "warehouse",
            "before + 1 AS first_missing",
            "week - 1 AS last_missing",
            "week - 1L - before AS n_weeks",
        )
    )


def compute_revision_drift(feed: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute each warehouse's forecast drift from first to latest revision, and how often it crosses capacity."""
    revision_stats = (
        filter_valid_revisions(feed)
        .select(*FORECAST_KEY, "revision_id", "forecast")
        .distinct()
        .groupBy(*FORECAST_KEY)
        .agg(
            F.expr("count(*) AS n_revisions"),
            F.expr("min_by(forecast, revision_id) AS initial"),
            F.expr("max_by(forecast, revision_id) AS latest"),
        )
    )
    return (
        revision_stats.join(capacities.filter("capacity > 0"), "warehouse")
        .groupBy("warehouse")
        .agg(
            F.expr("count(*) AS n_weeks"),
            F.expr("sum(n_revisions) AS n_revisions"),
            F.expr("count_if(latest != initial) AS weeks_changed"),
            F.expr("try_divide(sum(abs(latest - initial)), sum(initial)) AS drift"),
            F.expr("try_divide(sum(latest - initial), sum(initial)) AS bias"),
            F.expr(
                "count_if((initial > capacity) != (latest > capacity)) AS verdict_flips"
            ),
        )
    )


def audit_document_coverage(loads: DataFrame, documents: DataFrame) -> DataFrame:
    """Count, per week, the forecasts and overflows with no document, and the documents with no forecast."""
    document_keys = (
        documents.filter(
            f"doc_type = '{WAREHOUSE_TYPE}' AND warehouse IS NOT NULL AND week IS NOT NULL AND text != ''"
        )
        .select(*FORECAST_KEY)
        .distinct()
        .withColumn("described", F.lit(True))
    )
    return (
        loads.join(document_keys, FORECAST_KEY, "full")
        .groupBy("week")
        .agg(
            F.expr("count(forecast) AS n_forecasts"),
            F.expr("count_if(described IS NULL) AS n_undescribed"),
            F.expr("count_if(forecast > capacity) AS n_over"),
            F.expr(
                "count_if(forecast > capacity AND described IS NULL) AS n_over_undescribed"
            ),
            F.expr("count_if(forecast IS NULL) AS n_orphans"),
        )
    )


def audit_vectors(
    documents: DataFrame, vectors: DataFrame, dimension: int = PRECOMPUTED_DIMENSION
) -> DataFrame:
    """Return the ids whose vector is missing, invalid or orphaned. Neither texts nor vectors are shuffled."""
    text_flags = documents.selectExpr("id", "coalesce(text != '', false) AS has_text")
    vector_checks = vectors.withColumn(
        "problem", vector_validation_error(dimension=dimension)
    ).selectExpr("id", "problem", "true AS has_vector")
    return (
        text_flags.join(vector_checks, "id", "full")
        .selectExpr(
            "id",
            """CASE WHEN has_text IS NULL THEN 'orphan'
                    WHEN has_vector IS NULL THEN 'missing'
                    ELSE problem END AS problem""",
            "coalesce(has_text, false) AS has_text",
        )
        .filter("problem IS NOT NULL")
    )
