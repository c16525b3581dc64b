"""Incrementally update the tables with new revisions, writing only changed rows.

Every function is idempotent, so it is safe to rerun with the same input after an interruption or by accident.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.analytics.network import band_totals
from dockcast.operators.documents import (
    summary_documents,
    summary_part,
    warehouse_documents,
)
from dockcast.operators.forecasts import FORECAST_KEY, features, get_latest_revisions
from dockcast.operators.skew import semi_join
from dockcast.plans.refresh import Run, store_documents, store_forecasts
from dockcast.search.embedders import Embedder, WordEmbedder
from dockcast.search.index import SearchIndex
from dockcast.session import Scratch
from dockcast.sources.catalog import FORECAST_DATA, bootstrap
from dockcast.sources.tables import VersionMetadata, Table, TableSpec
from dockcast.sources.workspace import Store

NETWORK_BANDS = TableSpec(
    "network_bands",
    {
        "week": "int",
        **dict.fromkeys(
            ("n_warehouses", "total_forecast", "n_over", "n_near", "n_under"), "bigint"
        ),
    },
    ("week",),
)


def catch_up(
    store: Store,
    revisions: DataFrame,
    capacities: DataFrame,
    embedder: Embedder = WordEmbedder(),
) -> Mapping[str, int]:
    """Propagate revisions to the forecast table, knowledge base and search index, and return the index sync counts.

    The result matches what the last refresh would have written with these revisions included. The historical feed
    is not required.
    """
    _, documents = bootstrap(store)
    merge_revisions(store, revisions, capacities)
    update_knowledge_base(store)
    return SearchIndex(store, embedder).sync(documents)


def merge_revisions(store: Store, revisions: DataFrame, capacities: DataFrame) -> int:
    """Upsert possibly late or out-of-order revisions into the forecast table and return the number of rows written.

    If a refresh wrote the table, revisions are limited to that run's weeks and its what-if rules are applied.

    A revision also affects ``change_pct`` in the warehouse's next available week, however large the gap. Features are
    therefore recomputed over the affected range of each series, and only rows that differ are written.
    """
    table = store.table(FORECAST_DATA).ready_to_merge()
    latest = get_latest_revisions(revisions)
    if not table.is_written:
        return store_forecasts(store, latest, capacities)
    if run := table.notes.get("run"):
        latest = Run(**run).forecasts(store, latest)
    with Scratch(store.spark) as scratch:
        return table.merge(
            _compute_upserts(table, scratch.materialize(latest), capacities)
        )["rows"]


def _compute_upserts(
    table: Table, latest: DataFrame, capacities: DataFrame
) -> DataFrame:
    is_newer = "before.revision_id IS NULL AND revision_id IS NOT NULL OR revision_id > before.revision_id"
    merge_exprs = (
        f"if({is_newer}, {name}, before.{name}) AS {name}"
        for name in ("forecast", "revision_id")
    )
    affected_rows = latest.join(
        _read_affected_range(table, latest), FORECAST_KEY, "full"
    )
    change_type = """CASE WHEN precedes THEN NULL
                          WHEN before IS NULL THEN 'insert'
                          WHEN forecast != before.forecast OR capacity != before.capacity
                            OR NOT prev_forecast <=> before.prev_forecast THEN 'update'
                          WHEN NOT revision_id <=> before.revision_id THEN 'unchanged' END AS change_type"""
    features_df = features(
        affected_rows.selectExpr(*FORECAST_KEY, "before", "precedes", *merge_exprs),
        capacities,
    )
    return features_df.selectExpr("*", change_type).filter("change_type IS NOT NULL")


def _read_affected_range(table: Table, latest: DataFrame) -> DataFrame:
    """Read the existing rows from each warehouse's first to last revised week, plus the nearest row on each side.

    The scan skips other warehouses. Weeks outside the range form one group per side, reduced to that nearest row.
    """
    week_ranges = latest.groupBy("warehouse").agg(
        F.expr("min(week) AS low"), F.expr("max(week) AS high")
    )
    value_cols = ("forecast", "capacity", "prev_forecast", "revision_id")
    return (
        table.entries(latest.select("warehouse"), on=[])
        .join(week_ranges, "warehouse")
        .selectExpr(
            "*",
            "least(greatest(week, low - 1L), high + 1L) AS slot",
            "week < low AS precedes",
        )
        .groupBy("warehouse", "slot", "precedes")
        .agg(
            *(
                F.expr(f"min_by({name}, abs(week - slot)) AS {name}")
                for name in ("week", *value_cols)
            )
        )
        .selectExpr(
            *FORECAST_KEY, "precedes", f"struct({', '.join(value_cols)}) AS before"
        )
    )


def follow(
    source: Table,
    target: Table,
    rebuild: Callable[[VersionMetadata], object],
    revise: Callable[[DataFrame], DataFrame],
) -> None:
    """Sync a derived table to the latest version of its source.

    ``revise`` maps the source's changed rows to the target rows to upsert. On the first run, or if the source was
    overwritten, ``rebuild`` is called instead to overwrite the target, and receives the version metadata to record.
    """
    last_bookmark = target.create().notes.get("source")
    current_bookmark = source.bookmark()
    if last_bookmark and last_bookmark == current_bookmark:
        return
    changes = source.changes_since(last_bookmark)
    if changes is None:
        rebuild({"source": current_bookmark})
    else:
        target.upsert(revise(changes), {"source": current_bookmark})


def update_knowledge_base(store: Store) -> None:
    """Regenerate the warehouse documents and summary parts affected by changed forecast rows."""
    forecasts, documents = bootstrap(store)
    n_parts = documents.notes.get("summary_parts", 1)
    part = summary_part(n_parts).alias("part")

    def build_upserts(changes: DataFrame) -> DataFrame:
        latest = (
            changes.groupBy(*FORECAST_KEY)
            .agg(F.expr("max_by(struct(*), version) AS row"))
            .select("row.*")
        )
        affected_rows = forecasts.entries(changes.select("week"))
        if n_parts > 1:
            affected_rows = semi_join(
                affected_rows.select("*", part), changes.select("week", part)
            )
        return warehouse_documents(latest).unionByName(
            summary_documents(affected_rows, n_parts)
        )

    follow(
        forecasts, documents, lambda _: store_documents(store, n_parts), build_upserts
    )


def update_network_bands(store: Store) -> None:
    """Recompute the capacity band totals for weeks with changed forecast rows."""
    forecasts = store.table(FORECAST_DATA)
    bands = store.table(NETWORK_BANDS)

    def aggregate_bands(df: DataFrame) -> DataFrame:
        return band_totals(df.filter("capacity > 0"))

    follow(
        forecasts,
        bands,
        rebuild=lambda metadata: bands.replace(
            aggregate_bands(forecasts.read()), metadata
        ),
        revise=lambda changes: aggregate_bands(
            forecasts.entries(changes.select("week"))
        ),
    )
