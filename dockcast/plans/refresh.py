"""Scheduled full refresh of the forecast table, the knowledge base and the search index, in that order.

Each step reads the table written by the previous step and commits its own output atomically. The job is
idempotent, so a run that fails at any point can simply be rerun.
"""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.weeks import END_WEEK, Calendar
from dockcast.operators.documents import SUMMARY_TYPE, WAREHOUSE_TYPE, knowledge_base
from dockcast.operators.forecasts import features, get_latest_revisions
from dockcast.operators.generation import DEFAULT_SEED, draw_capacities, draw_forecasts
from dockcast.operators.scenarios import apply_scenarios
from dockcast.search.embedders import Embedder, WordEmbedder
from dockcast.search.index import SearchIndex
from dockcast.sources.catalog import FORECAST_DATA, KNOWLEDGE_BASE, bootstrap
from dockcast.sources.workspace import Store, Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishConfig:
    """Document settings for an environment: the embedder and the number of parts per weekly summary."""

    embedder: Embedder = WordEmbedder()
    summary_parts: int = 1


@dataclass(frozen=True)
class Run:
    """The week range and scenario rules of a forecast table, saved in its metadata and reused by later merges."""

    end_week: int
    n_weeks: int | None
    rules_folder: str

    @classmethod
    def start(
        cls, store: Store, rules: DataFrame, end_week: int, n_weeks: int | None
    ) -> "Run":
        """Create a run with a snapshot of the rules, so later edits to them do not affect it."""
        run = cls(end_week, n_weeks, f"_rules/{uuid.uuid4().hex}")
        rules.write.parquet(f"{store.location}/{run.rules_folder}")
        return run

    def forecasts(self, store: Store, latest: DataFrame) -> DataFrame:
        """Filter the latest forecasts (one per warehouse-week) to the run's weeks and apply its scenario rules."""
        if self.n_weeks is not None:
            latest = latest.filter(Calendar(self.end_week, self.n_weeks).covers())
        return apply_scenarios(
            latest,
            store.spark.read.parquet(f"{store.location}/{self.rules_folder}"),
            self.end_week,
        )


@dataclass(frozen=True)
class RunReport:
    """Counts of the forecast rows, documents by type and index entries written by a run."""

    forecast_rows: int
    documents: Mapping[str, int]
    index_entries: Mapping[str, int]


def refresh(
    workspace: Workspace,
    environment: str,
    revisions: DataFrame,
    capacities: DataFrame,
    rules: DataFrame,
    end_week: int = END_WEEK,
    n_weeks: int | None = None,
    publishing: PublishConfig = PublishConfig(),
) -> RunReport:
    """Rebuild an environment from the revision feed, using all weeks or only the last ``n_weeks``."""
    store = workspace.store(environment)
    run = Run.start(store, rules, end_week, n_weeks)
    return _publish(store, run, get_latest_revisions(revisions), capacities, publishing)


def refresh_from_seed(
    workspace: Workspace,
    environment: str,
    warehouses: DataFrame,
    rules: DataFrame,
    seed: int = DEFAULT_SEED,
    end_week: int = END_WEEK,
    n_weeks: int = 10,
    publishing: PublishConfig = PublishConfig(),
) -> RunReport:
    """Rebuild an environment from synthetic capacities and forecasts for the given warehouses."""
    store = workspace.store(environment)
    calendar = Calendar(end_week, n_weeks)
    run = Run.start(store, rules, end_week, n_weeks)
    forecasts = draw_forecasts(warehouses, calendar, seed)
    report = _publish(
        store, run, forecasts, draw_capacities(warehouses, seed), publishing
    )
    log.info(
        "Generated %d forecasts for weeks %d to %d",
        report.forecast_rows,
        calendar.first_week,
        end_week,
    )
    return report


def store_forecasts(
    store: Store, forecasts: DataFrame, capacities: DataFrame, run: Run | None = None
) -> int:
    """Overwrite the forecast table with the features of one forecast per warehouse-week and return the row count."""
    if "revision_id" not in forecasts.columns:
        forecasts = forecasts.withColumn("revision_id", F.expr("bigint(NULL)"))
    table = store.table(FORECAST_DATA)
    feature_rows = features(forecasts, capacities, table.arrange)
    n_rows = table.replace(feature_rows, {"run": run and asdict(run)}, arranged=True)[
        "rows"
    ]
    log.info("Wrote %d rows to %s", n_rows, table.name)
    return n_rows


def store_documents(store: Store, summary_parts: int = 1) -> Mapping[str, int]:
    """Overwrite the knowledge base with documents built from the stored forecasts and return counts by type.

    The documents, and the blocks of names in a summary, inherit the sort order of the forecast table.
    """
    source = store.table(FORECAST_DATA)
    target = store.table(KNOWLEDGE_BASE)
    metadata = {"source": source.bookmark(), "summary_parts": summary_parts}
    type_filters = {
        doc_type: f"doc_type = '{doc_type}'"
        for doc_type in (WAREHOUSE_TYPE, SUMMARY_TYPE)
    }
    metrics = target.replace(
        knowledge_base(source.read(), summary_parts, source.stored_block),
        metadata,
        **type_filters,
    )
    counts = {doc_type: metrics[doc_type] for doc_type in type_filters}
    log.info("Wrote %s documents to %s", counts, target.name)
    return counts


def _publish(
    store: Store,
    run: Run,
    latest: DataFrame,
    capacities: DataFrame,
    publishing: PublishConfig,
) -> RunReport:
    _, document_table = bootstrap(store)
    return RunReport(
        forecast_rows=store_forecasts(
            store, run.forecasts(store, latest), capacities, run
        ),
        documents=store_documents(store, publishing.summary_parts),
        index_entries=SearchIndex(store, publishing.embedder).sync(document_table),
    )
