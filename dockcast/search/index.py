"""Persistent search index of documents and their text embeddings, updated incrementally."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.changes import FIELDS, compare, get_latest_changes
from dockcast.operators.documents import filter_documents
from dockcast.schemas import DOCUMENT_SCHEMA, FILTER_COLUMNS
from dockcast.search import exact
from dockcast.search.embedders import Embedder, WordEmbedder
from dockcast.search.scoring import FULL_HIT_SCORING
from dockcast.session import Scratch
from dockcast.sources.catalog import KNOWLEDGE_BASE
from dockcast.sources.inputs import conform
from dockcast.sources.tables import Table, TableSpec
from dockcast.sources.workspace import Store

log = logging.getLogger(__name__)

INDEX_NAME = "knowledge_base_index"

_HIDDEN_COLUMNS = {"version": "bigint", "embedded_in": "bigint", "text_hash": "binary"}
_TEXT_HASH = "unhex(md5(text)) AS text_hash"


class MissingIndexError(LookupError):
    """The index has not been built."""


class EmbedderMismatchError(ValueError):
    """The index was built with a different embedder, so the vectors are not comparable."""


class SearchIndex:
    """A search index in a store. It must be opened with the same embedder that is used to build it.

    Besides the document and its ``embedding``, each entry stores the ``version`` of its latest change, the index
    version in which its vector was computed (``embedded_in``), and a text hash that lets a sync avoid reading texts
    or vectors. Entries are sorted by their metadata, so a filtered search can skip most of the data.
    A document without words has a null vector and never appears in search results.
    """

    def __init__(
        self, store: Store, embedder: Embedder = WordEmbedder(), name: str = INDEX_NAME
    ) -> None:
        self.embedder = embedder
        columns = {**DOCUMENT_SCHEMA, "embedding": embedder.vector_type}
        sort_cols = (*KNOWLEDGE_BASE.order, "id")
        self.table = store.table(
            TableSpec(
                name,
                columns,
                ("id",),
                _HIDDEN_COLUMNS,
                order=sort_cols,
                codec=KNOWLEDGE_BASE.codec,
            )
        )

    def exists(self) -> bool:
        """Return whether an index build has completed."""
        return self.table.is_written

    def create_if_absent(self, documents: DataFrame) -> "SearchIndex":
        """Build the index from the documents. An existing or concurrently created index is left unchanged."""
        self._build(self.table.arrange(documents))
        self._check()
        return self

    def apply_changes(self, feed: DataFrame) -> Mapping[str, int]:
        """Apply a batch from a change feed, embedding only new or changed text.

        Changes no newer than the stored version are ignored, even for deleted entries, so late, duplicate and
        out-of-order changes are safe. Returns the number of ``rows`` merged, ``deleted`` and ``embedded``.
        """
        self._check()
        changes = get_latest_changes(feed).join(
            self._stored(feed.select("id")), "id", "left"
        )
        return self._merge(
            changes.filter("old.version IS NULL OR version > old.version")
        )

    def reconcile(
        self, documents: DataFrame, bookmark: str | None = None
    ) -> Mapping[str, int]:
        """Update the index to match ``documents`` exactly, using a full comparison of metadata and text hashes.

        ``documents`` is read again to fetch the text of changed rows. ``bookmark`` is the source position to record.
        """
        hashed = documents.selectExpr("id", *FILTER_COLUMNS, _TEXT_HASH)
        diff = compare(self.read(), hashed, ["id"], [*FILTER_COLUMNS, "text_hash"])
        with Scratch(documents.sparkSession) as scratch:
            changed_ids = scratch.materialize(
                diff.filter("change_type != 'unchanged'").select("id", "change_type")
            )
            changes = documents.select(*DOCUMENT_SCHEMA).join(changed_ids, "id")
            changes = changes.unionByName(
                changed_ids.filter("change_type = 'delete'"), allowMissingColumns=True
            )
            changes = changes.selectExpr("*", "bigint(NULL) AS version")
            return self._merge(
                changes.join(self._stored(changed_ids.select("id")), "id", "left"),
                bookmark,
            )

    def sync(self, source: Table) -> Mapping[str, int]:
        """Sync the index with a stored document table, creating the index if it does not exist.

        If nothing else has written to the index, the sync is incremental: it uses the source's change feed and
        reads only changed documents. Otherwise it falls back to a full comparison.
        """
        latest_bookmark = source.bookmark()
        if latest_bookmark is None:
            return self.follow(source.name)
        if counts := self._build(source.read(), latest_bookmark):
            return counts
        self._check()
        synced_bookmark = self.table.create().notes["source"]
        if synced_bookmark == latest_bookmark:
            return {"rows": 0, "deleted": 0, "embedded": 0}
        feed = source.changes_since(synced_bookmark)
        if feed is None:
            return self.reconcile(source.read(), latest_bookmark)
        return self._merge(
            get_latest_changes(feed).join(
                self._stored(feed.select("id")), "id", "left"
            ),
            latest_bookmark,
        )

    def follow(self, table_name: str) -> Mapping[str, int]:
        """Like :meth:`sync`, but for any catalog table with the document columns. The source is not modified.

        A null or duplicate id raises ``ValueError`` and leaves the index unchanged.
        """
        spark = self.table.store.spark
        spark.catalog.refreshTable(table_name)
        documents = conform(spark.table(table_name), DOCUMENT_SCHEMA)
        if (
            invalid_row := documents.groupBy("id")
            .count()
            .filter("id IS NULL OR count > 1")
            .first()
        ):
            raise ValueError(
                f"{table_name} has a null or repeated id: {invalid_row.id!r}"
            )
        return self._build(self.table.arrange(documents)) or self.reconcile(documents)

    def read(self) -> DataFrame:
        """Return the index entries, excluding deleted documents."""
        self._check()
        return (
            self.table.entries().filter("change_type != 'delete'").drop("change_type")
        )

    def search(
        self,
        query: str,
        num_results: int = exact.DEFAULT_RESULTS,
        filters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Return the documents most similar to the query, among those whose metadata matches all ``filters``."""
        documents = filter_documents(self.read(), filters or {})
        question = exact.create_question_df(documents.sparkSession, query, num_results)
        hits = exact.broadcast_search(
            self._requests(question).toArrow(), documents, FULL_HIT_SCORING
        )
        return exact.rank_hits(hits).drop("query_id")

    def search_all(
        self, questions: DataFrame, limits: exact.Limits = exact.Limits()
    ) -> DataFrame:
        """Return hits for each row of ``query_id`` and ``question``, with optional ``num_results`` and ``filters``."""
        return exact.nearest(
            self._requests(questions), self.read(), FULL_HIT_SCORING, limits
        )

    def search_embedded(self, questions: DataFrame, embedder_name: str) -> DataFrame:
        """Like :meth:`search_all`, but for questions that already have an ``embedding`` from the named embedder."""
        if embedder_name != self.embedder.name:
            raise EmbedderMismatchError(
                f"The index takes vectors of {self.embedder.name}, not of {embedder_name}."
            )
        return exact.nearest(
            exact.build_requests(questions), self.read(), FULL_HIT_SCORING
        )

    def _build(
        self, documents: DataFrame, bookmark: str | None = None
    ) -> Mapping[str, int] | None:
        """Build the index and return the counts of entries written, or None if it already exists."""
        if self.exists():
            return None
        entries = documents.select(*DOCUMENT_SCHEMA).withColumn(
            "embedding", self.embedder.embed("text")
        )
        n_rows = self.table.initialize(
            entries.selectExpr("*", "NULL AS version", "1 AS embedded_in", _TEXT_HASH),
            {
                "embedder": self.embedder.name,
                "dimension": self.embedder.dimension,
                "source": bookmark,
            },
        )
        return (
            None
            if n_rows is None
            else {"rows": n_rows, "deleted": 0, "embedded": n_rows}
        )

    def _requests(self, questions: DataFrame) -> DataFrame:
        return exact.build_requests(
            questions.withColumn("embedding", self.embedder.embed("question"))
        )

    def _check(self) -> None:
        metadata = self.table.notes
        if not metadata:
            raise MissingIndexError(f"{self.table.name} has not been built.")
        if (metadata["embedder"], metadata["dimension"]) != (
            self.embedder.name,
            self.embedder.dimension,
        ):
            raise EmbedderMismatchError(
                f"{self.table.name} holds vectors of {metadata['embedder']} in {metadata['dimension']} dimensions, "
                f"not of {self.embedder.name} in {self.embedder.dimension}."
            )

    def _stored(self, ids: DataFrame) -> DataFrame:
        """Look up the stored entries for ``ids`` as an ``old`` struct column, excluding text and embeddings."""
        old_expr = f"struct(change_type != 'delete' AS existed, {', '.join([*FILTER_COLUMNS, *_HIDDEN_COLUMNS])}) AS old"
        return self.table.entries(ids).selectExpr("id", old_expr)

    def _merge(
        self, changes: DataFrame, bookmark: str | None = None
    ) -> Mapping[str, int]:
        """Merge changes into the index. Expects one row per id, with the existing entry in ``old``."""
        version = self.table.version + 1
        flagged = changes.selectExpr(
            "*", _TEXT_HASH, "change_type != 'delete' AS stays"
        ).selectExpr(
            "*",
            "stays AND old.existed IS TRUE AND text_hash <=> old.text_hash AS same_text",
        )
        with Scratch(changes.sparkSession) as scratch:
            flagged, metrics = scratch.materialize_measured(
                flagged, reused="count_if(same_text)"
            )
            new_vector = self.embedder.embed(F.expr("if(stays, text, NULL)"))
            embedded = flagged.filter("NOT same_text").withColumn(
                "embedding", new_vector
            )
            if metrics["reused"]:
                same_text_rows = flagged.filter("same_text")
                vectors = self.table.entries(
                    same_text_rows.select("id", "old.week", "old.warehouse"), ["id"]
                )
                embedded = embedded.unionByName(
                    same_text_rows.join(vectors.select("id", "embedding"), "id")
                )
            entries = embedded.selectExpr(
                "id",
                "version",
                "embedding",
                *(
                    f"if(stays, {name}, NULL) AS {name}"
                    for name in (*FIELDS, "text_hash")
                ),
                f"if(stays, if(same_text, old.embedded_in, {version}), NULL) AS embedded_in",
                "CASE WHEN NOT stays THEN 'delete' WHEN old.existed THEN 'update' ELSE 'insert' END AS change_type",
            )
            counters = {
                "deleted": "change_type = 'delete'",
                "embedded": f"embedded_in = {version}",
            }
            counts = self.table.merge(entries, {"source": bookmark}, **counters)
        log.info("Synced %s: %s", self.table.name, counts)
        return counts
