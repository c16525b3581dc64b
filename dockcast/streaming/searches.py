"""Streaming jobs for search: index updates, context retrieval for incoming questions, and traffic monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.plans.incremental import follow
from dockcast.search.exact import search_external_vectors
from dockcast.search.index import SearchIndex
from dockcast.search.prompts import attach_hits, with_context
from dockcast.sources.search_log import decode_requests
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store
from dockcast.streaming.triggers import run_available_now

QUESTION_CONTEXTS = TableSpec(
    "question_contexts",
    {"query_id": "bigint", "n_hits": "int", "context": "string"},
    ("query_id",),
)
SEEN_REQUESTS = TableSpec(
    "seen_requests",
    {
        "request_id": "bigint",
        "hour_start": "timestamp_ntz",
        "failed": "boolean",
        "n_hits": "int",
    },
    ("request_id",),
    order=("hour_start", "request_id"),
)
SEARCH_TRAFFIC = TableSpec(
    "search_traffic",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("n_requests", "n_failed", "n_empty", "n_hits"), "bigint"),
    },
    ("hour_start",),
)

# Avoid date_trunc: it converts through the session time zone and shifts timestamps that fall in a DST gap.
_HOUR_START = "make_timestamp_ntz(year(asked_at), month(asked_at), day(asked_at), hour(asked_at), 0, 0)"


def apply_change_stream(index: SearchIndex, changes: DataFrame) -> None:
    """Apply the document changes that arrived since the last trigger to an existing index."""
    run_available_now(changes, index.table, index.apply_changes)


def prepare_contexts(
    store: Store, questions: DataFrame, documents: DataFrame, vectors: DataFrame
) -> None:
    """Retrieve and store a context block for each incoming question, using embeddings from an external model."""
    contexts_table = store.table(QUESTION_CONTEXTS)

    def process_batch(batch_df: DataFrame) -> None:
        unique_questions = batch_df.dropDuplicates(["query_id"])
        hits = search_external_vectors(unique_questions, documents, vectors)
        contexts = with_context(attach_hits(unique_questions.select("query_id"), hits))
        contexts_table.insert_new(contexts.drop("hits"))

    run_available_now(questions, contexts_table, process_batch)


def monitor_traffic(store: Store, search_log: DataFrame) -> None:
    """Maintain hourly counts of requests, failures and empty results, deduplicated by request ID."""
    requests_table = store.table(SEEN_REQUESTS)
    traffic_table = store.table(SEARCH_TRAFFIC).create()

    def process_batch(batch_df: DataFrame) -> None:
        requests = decode_requests(batch_df).selectExpr(
            "request_id",
            f"{_HOUR_START} AS hour_start",
            "failed",
            "size(hits) AS n_hits",
        )
        requests_table.insert_new(requests)
        follow(
            requests_table,
            traffic_table,
            rebuild=lambda metadata: traffic_table.replace(
                _aggregate_hourly(requests_table.read()), metadata
            ),
            revise=lambda new_rows: _aggregate_hourly(
                requests_table.entries(new_rows.select("hour_start"))
            ),
        )

    run_available_now(search_log, requests_table, process_batch)


def _aggregate_hourly(requests: DataFrame) -> DataFrame:
    return requests.groupBy("hour_start").agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(failed) AS n_failed"),
        F.expr("count_if(NOT failed AND n_hits = 0) AS n_empty"),
        F.expr("sum(n_hits) AS n_hits"),
    )
