"""Search quality and usage metrics, including checks of hits against the forecasts and the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions import capacity
from dockcast.functions.text import tokens
from dockcast.operators.documents import with_warehouse_text
from dockcast.operators.forecasts import FORECAST_KEY
from dockcast.operators.skew import salted_left_join, semi_join, running_max, with_scans
from dockcast.search.embedders import Embedder, WordEmbedder
from dockcast.session import materialize

OVERFLOW_QUESTION = "Which warehouses exceed capacity?"

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def with_forecast_metrics(
    hits: DataFrame, forecasts: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Enrich each hit with the current forecast, utilization and status of its warehouse-week."""
    hits = materialize(hits.select("request_id", "rank", "id", *FORECAST_KEY))
    metrics = (
        semi_join(forecasts, hits.select(*FORECAST_KEY))
        .join(capacities.filter("capacity > 0"), "warehouse", "left")
        .withColumn("utilization", capacity.utilization())
        .withColumn("status", F.when(F.isnotnull("utilization"), capacity.status()))
    )
    enriched_hits = salted_left_join(
        hits, metrics, FORECAST_KEY, spread_by="request_id"
    )
    return enriched_hits.select(*hits.columns, "forecast", "utilization", "status")


def overflow_recall(
    features: DataFrame,
    question: str = OVERFLOW_QUESTION,
    k: int = 50,
    embedder: Embedder = WordEmbedder(),
) -> DataFrame:
    """Compute weekly precision@k and recall@k for the question, treating over-capacity warehouses as relevant."""
    rank_expr = (
        "row_number() OVER (PARTITION BY week ORDER BY score DESC, warehouse) AS rank"
    )
    features = features.withColumn("band", capacity.band())
    hit_counts = (
        with_warehouse_text(features)
        .withColumn("score", embedder.similarity("text", question))
        .selectExpr("week", "band = 'over' AS is_over", rank_expr)
        .filter(f"rank <= {k:d}")
        .groupBy("week")
        .agg(
            F.expr("int(count(*)) AS n_hits"),
            F.expr("int(count_if(is_over)) AS n_found"),
        )
    )
    ground_truth = features.groupBy("week").agg(
        F.expr("count_if(band = 'over') AS n_over")
    )
    return hit_counts.join(ground_truth, "week").selectExpr(
        "week",
        "n_hits",
        "n_over",
        "n_found",
        "n_found / n_hits AS hit_precision",
        "try_divide(n_found, n_over) AS hit_recall",
    )


def find_stale_hits(hits: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the hits whose document had been deleted or whose text had changed as of the request time.

    A popular document has many hits and many changes, so a many-to-many join would be expensive. Instead, both are
    unioned into one timeline per document, where each hit is matched to the highest preceding version. Texts are
    hashed with SHA-256 before the shuffle.
    """
    changes = change_feed.selectExpr(
        "id",
        "committed_at AS at",
        "struct(version, committed_at, change_type = 'delete' AS deleted, unhex(sha2(text, 256)) AS digest) AS change",
    ).distinct()
    served_hits = hits.filter("id IS NOT NULL").selectExpr(
        "id", "asked_at AS at", "request_id", "rank", "unhex(sha2(text, 256)) AS digest"
    )
    # Changes have a null request_id, so they sort before hits with the same timestamp.
    timeline = materialize(changes.unionByName(served_hits, allowMissingColumns=True))
    return (
        with_scans(
            timeline,
            ["id"],
            ["at", "request_id", "change.version"],
            latest=running_max("change"),
        )
        .filter(
            "request_id IS NOT NULL AND latest IS NOT NULL AND (latest.deleted OR NOT digest <=> latest.digest)"
        )
        .selectExpr(
            "request_id",
            "rank",
            "id",
            "if(latest.deleted, 'deleted', 'outdated') AS reason",
            "latest.version",
            "bigint(at - latest.committed_at) AS lag_seconds",
        )
    )


def daily_search_metrics(requests: DataFrame) -> DataFrame:
    """Compute daily request and hit counts, and approximate distinct counts of the documents and warehouses hit."""

    def approx_count_distinct(column: str) -> str:
        # Hash first, because the sketch ignores empty strings.
        return f"hll_sketch_estimate(hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K}))"

    return (
        requests.selectExpr("date(asked_at) AS asked_on", "inline_outer(hits)")
        .groupBy("asked_on")
        .agg(
            F.expr("count_if(coalesce(rank, 1) = 1) AS n_requests"),
            F.expr("count(rank) AS n_hits"),
            F.expr(f"{approx_count_distinct('id')} AS distinct_documents"),
            F.expr(f"{approx_count_distinct('warehouse')} AS distinct_warehouses"),
        )
    )


def find_frequent_questions(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the questions that account for at least ``min_percent`` of requests.

    Case and punctuation are ignored, and requests with no tokens are excluded.
    """
    counts = (
        requests.selectExpr(f"array_join({tokens('question')}, ' ') AS wording")
        .groupBy("wording")
        .agg(F.expr("count_if(wording != '') AS n_requests"))
    )
    min_requests = counts.selectExpr(f"sum(n_requests) * {min_percent} / 100").scalar()
    return counts.filter("n_requests > 0").filter(F.col("n_requests") >= min_requests)
