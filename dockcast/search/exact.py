"""Exact nearest-neighbour search by cosine similarity, for any number of requests and documents.

Filters apply before ranking. Scores are rounded to six decimal places and ties are broken by ascending id, so results
do not depend on partitioning. Up to a few thousand requests are broadcast and answered in one scan that shuffles only
each partition's top hits. Above that, requests and documents are cogrouped by filter value in tiles of bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, IntegerType, StructType

from dockcast.functions.embeddings import PRECOMPUTED_DIMENSION, is_valid_vector
from dockcast.functions.text import quoted
from dockcast.schemas import FILTER_COLUMNS, HIT_COLUMNS, validate_filters
from dockcast.search.scoring import Scoring
from dockcast.session import materialize, materialize_measured

DEFAULT_RESULTS = 5

# Scope key for requests with no filters.
NO_FILTERS = "{}"

# Aggregate expression that collects the distinct combinations of filter columns used by requests (at most eight).
FILTER_SETS = "collect_set(array_compact(array({})))".format(
    ", ".join(f"if({name} IS NULL, NULL, '{name}')" for name in FILTER_COLUMNS)
)


@dataclass(frozen=True)
class Limits:
    """Broadcast thresholds and tile sizes. They affect the query plan but never the results."""

    broadcast_requests: int = 8_192
    broadcast_elements: int = 4_000_000
    tile_requests: int = 4_096
    tile_documents: int = 32_768


def create_question_df(
    spark: SparkSession, question: str, num_results: int = DEFAULT_RESULTS
) -> DataFrame:
    """Create a single-row DataFrame for a question, with ``query_id`` 0."""
    df = spark.range(1, numPartitions=1).toDF("query_id")
    return df.withColumns(
        {"question": F.lit(question), "num_results": F.lit(num_results)}
    )


def build_requests(questions: DataFrame) -> DataFrame:
    """Build search requests from questions that have an ``embedding`` and ask for at least one result.

    ``num_results`` and the ``filters`` struct are optional: either column may be missing or null.
    """
    num_results_expr = "num_results" if "num_results" in questions.columns else "NULL"
    filter_cols = (
        questions.select("filters.*").columns if "filters" in questions.columns else []
    )
    validate_filters(filter_cols)
    filter_exprs = (
        f"cast({f'filters.{name}' if name in filter_cols else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in FILTER_COLUMNS.items()
    )
    return questions.selectExpr(
        "query_id",
        f"int(coalesce({num_results_expr}, {DEFAULT_RESULTS})) AS k",
        *filter_exprs,
        "embedding",
    ).where("k >= 1 AND embedding IS NOT NULL")


def build_external_requests(
    questions: DataFrame, dimension: int = PRECOMPUTED_DIMENSION
) -> DataFrame:
    """Build search requests from questions that have a valid vector from an external model."""
    return build_requests(questions.where(is_valid_vector(dimension=dimension)))


def attach_external_vectors(
    documents: DataFrame, vectors: DataFrame, dimension: int = PRECOMPUTED_DIMENSION
) -> DataFrame:
    """Join documents to their ``embedding`` from an external model, dropping those without a valid vector."""
    return documents.join(vectors.where(is_valid_vector(dimension=dimension)), "id")


def nearest(
    requests: DataFrame,
    documents: DataFrame,
    scoring: Scoring = Scoring(),
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the top k documents per request, with ``query_id``, ``rank``, ``score`` and ``scoring.columns``."""
    requests, metrics = materialize_measured(
        requests, elements="nvl(sum(size(embedding)), 0)", filter_sets=FILTER_SETS
    )
    if (
        metrics["rows"] <= limits.broadcast_requests
        and metrics["elements"] <= limits.broadcast_elements
    ):
        return rank_hits(broadcast_search(requests.toArrow(), documents, scoring))
    documents = explode_scopes(
        materialize(_select_searchable(documents, [*FILTER_COLUMNS, *scoring.columns])),
        metrics["filter_sets"],
    )
    requests = with_scope(requests).drop(*FILTER_COLUMNS)
    return rank_hits(
        in_tiles(
            requests,
            _select_searchable(documents, ["scope", *scoring.columns]),
            ["scope"],
            scoring,
            limits,
        )
    )


def search_external_vectors(
    questions: DataFrame,
    documents: DataFrame,
    vectors: DataFrame,
    limits: Limits = Limits(),
    dimension: int = PRECOMPUTED_DIMENSION,
) -> DataFrame:
    """Search external vectors and return full hits. Text is left out of the vector join and fetched only for hits."""
    requests = build_external_requests(questions, dimension)
    hits = nearest(
        requests, attach_external_vectors(documents, vectors, dimension), limits=limits
    )
    return documents.join(materialize(hits), "id").select(
        "query_id", "rank", "score", *HIT_COLUMNS
    )


def broadcast_search(
    requests: pa.Table, documents: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return the top hits per partition. The caller must ensure that ``requests`` is small enough to broadcast."""
    filter_cols = [name for name in FILTER_COLUMNS if name in requests.column_names]
    documents = _select_searchable(documents, [*filter_cols, *scoring.columns])
    for name in filter_cols:
        # If every request filters on this column, push the filter down so the scan can skip other values.
        if requests[name].null_count == 0:
            values = (
                quoted(v) if isinstance(v, str) else str(v)
                for v in requests[name].unique().to_pylist()
            )
            documents = documents.where(f"{name} IN ({', '.join(values) or 'NULL'})")
    requests_broadcast = documents.sparkSession.sparkContext.broadcast(requests)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scoring.best(requests_broadcast.value, batches)

    return documents.mapInArrow(
        search_partition,
        _build_hit_schema(
            from_arrow_type(requests["query_id"].type), documents, scoring
        ),
    )


def with_scope(requests: DataFrame) -> DataFrame:
    """Add ``scope``, a join key that encodes the request's combination of filter values."""
    return requests.withColumn("scope", F.expr(_scope_key_sql(FILTER_COLUMNS)))


def explode_scopes(
    documents: DataFrame, filter_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode each document into one row per filter set whose columns are all non-null, adding the ``scope`` key."""
    conditions = (
        " AND ".join(["true", *(f"{name} IS NOT NULL" for name in columns)])
        for columns in filter_sets
    )
    scopes = (
        f"if({condition}, {_scope_key_sql(columns)}, NULL)"
        for condition, columns in zip(conditions, filter_sets)
    )
    scope = F.expr(f"explode(array({', '.join(scopes) or 'string(NULL)'}))")
    return documents.withColumn("scope", scope).where("scope IS NOT NULL")


def in_tiles(
    requests: DataFrame,
    documents: DataFrame,
    keys: Sequence[str],
    scoring: Scoring,
    limits: Limits,
) -> DataFrame:
    """Return the top hits per tile for requests and documents that match on ``keys``. Both inputs are read twice.

    For each key, requests and documents are hash-partitioned into a number of blocks based on their row counts.
    A tile pairs one request block with one document block, which spreads a skewed key across the cluster.
    """

    def count_blocks(df: DataFrame, block_size: int, block_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr(f"ceil(count(*) / {block_size:d}) AS n_{block_col}")
        )

    block_counts = materialize(
        count_blocks(requests, limits.tile_requests, "request_block").join(
            count_blocks(documents, limits.tile_documents, "document_block"), list(keys)
        )
    )

    def group_by_tile(
        df: DataFrame, id_col: str, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        return (
            df.join(block_counts, list(keys))
            .withColumn(hashed_col, F.expr(f"pmod(xxhash64({id_col}), n_{hashed_col})"))
            .withColumn(
                replicated_col, F.expr(f"explode(sequence(0L, n_{replicated_col} - 1))")
            )
            # Re-alias the columns to avoid ambiguous references when both sides of the cogroup come from one table.
            .selectExpr(
                *(
                    f"{name} AS {name}"
                    for name in (*df.columns, hashed_col, replicated_col)
                )
            )
            .groupBy(*keys, "request_block", "document_block")
        )

    schema = _build_hit_schema(requests.schema["query_id"].dataType, documents, scoring)
    empty_hits = to_arrow_schema(schema).empty_table()

    def search_tile(tile_requests: pa.Table, tile_documents: pa.Table) -> pa.Table:
        hits = list(scoring.best(tile_requests, tile_documents.to_batches()))
        return pa.Table.from_batches(hits) if hits else empty_hits

    request_tiles = group_by_tile(
        requests, "query_id", "request_block", "document_block"
    )
    document_tiles = group_by_tile(documents, "id", "document_block", "request_block")
    return request_tiles.cogroup(document_tiles).applyInArrow(search_tile, schema)


def rank_hits(hits: DataFrame) -> DataFrame:
    """Merge per-partition or per-tile hits into the top k for each request, adding ``rank``."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank"
    )
    return (
        hits.selectExpr("query_id", rank_expr, "* EXCEPT (query_id)")
        .where("rank <= k")
        .drop("k")
    )


def _select_searchable(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    return documents.where("embedding IS NOT NULL").select(
        *dict.fromkeys([*columns, "embedding"])
    )


def _scope_key_sql(columns: Sequence[str]) -> str:
    return (
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'true'))"
        if columns
        else f"'{NO_FILTERS}'"
    )


def _build_hit_schema(
    query_id: DataType, documents: DataFrame, scoring: Scoring
) -> StructType:
    schema = (
        StructType()
        .add("query_id", query_id)
        .add("k", IntegerType())
        .add("score", DoubleType())
    )
    for name in scoring.columns:
        schema.add(name, documents.schema[name].dataType)
    return schema
