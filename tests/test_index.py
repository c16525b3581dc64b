from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from dockcast.search.embedders import ModelEmbedder, WordEmbedder
from dockcast.search.index import EmbedderMismatchError, MissingIndexError, SearchIndex
from dockcast.search.stand_ins import TRIGRAM_EMBEDDER
from dockcast.sources.catalog import KNOWLEDGE_BASE, bootstrap, create_scratch_schema
from dockcast.sources.tables import Table
from tests.helpers import (
    SimulatedJobFailure,
    create_df,
    collect_sorted_rows,
    stop_before_commit,
)


def documents(spark, **texts):
    return create_df(
        spark,
        "kb_documents",
        [(doc_id, 1, "A", "warehouse", text) for doc_id, text in texts.items()],
    )


def changes(spark, *rows):
    return create_df(
        spark,
        "kb_changes",
        [(doc_id, 2, "A", "warehouse", *rest) for doc_id, *rest in rows],
    )


def read_indexed_texts(index):
    return dict(collect_sorted_rows(index.read().select("id", "text")))


def test_create_if_absent_does_not_overwrite_existing_index(spark, store):
    SearchIndex(store).create_if_absent(documents(spark, a="x"))
    assert read_indexed_texts(
        SearchIndex(store).create_if_absent(documents(spark, b="y"))
    ) == {"a": "x"}


def test_failed_build_does_not_create_index(spark, store):
    with stop_before_commit("knowledge_base_index"), pytest.raises(SimulatedJobFailure):
        SearchIndex(store, TRIGRAM_EMBEDDER).create_if_absent(documents(spark, a="x"))
    with pytest.raises(MissingIndexError):
        SearchIndex(store).search("x")
    index = SearchIndex(store).create_if_absent(documents(spark, b="y"))
    assert [hit.id for hit in index.search("y").collect()] == ["b"]


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_losing_index_creation_race_does_not_raise(spark, store, step):
    losing_index = SearchIndex(store)

    def run_after_competing_build(*args, **kwargs):
        SearchIndex(store).create_if_absent(documents(spark, winner="x"))
        return getattr(Table, step)(losing_index.table, *args, **kwargs)

    with mock.patch.object(losing_index.table, step, run_after_competing_build):
        losing_index.create_if_absent(documents(spark, loser="y"))
    assert read_indexed_texts(losing_index) == {"winner": "x"}


def test_concurrent_builds_create_single_index(spark, store):
    def build_index(doc_id):
        return read_indexed_texts(
            SearchIndex(store).create_if_absent(documents(spark, **{doc_id: "x"}))
        )

    with ThreadPoolExecutor(4) as pool:
        first, *others = pool.map(build_index, "abcd")
    assert len(first) == 1 and others == [first] * 3


def test_search_rejects_mismatched_embedder(spark, store):
    index = SearchIndex(store).create_if_absent(documents(spark, a="x"))
    for other_embedder in (WordEmbedder(dimension=64), TRIGRAM_EMBEDDER):
        with pytest.raises(EmbedderMismatchError):
            SearchIndex(store, other_embedder).search("x")
    questions_df = create_df(spark, "questions", [(1, "x")]).withColumn(
        "embedding", index.embedder.embed("question")
    )
    assert index.search_embedded(questions_df, index.embedder.name).first().score == 1
    with pytest.raises(EmbedderMismatchError):
        index.search_embedded(questions_df, "another-model")


def test_only_new_or_changed_text_is_embedded(spark, store):
    embedded_count = spark.sparkContext.accumulator(0)

    def embed_and_count(texts):
        embedded_count.add(len(texts))
        return [[1, len(text)] for text in texts]

    index = SearchIndex(store, ModelEmbedder("counting", 2, lambda: embed_and_count))
    index.create_if_absent(documents(spark, a="x", b="y", c="z"))
    rows = [
        ("a", "x", "update", 1),
        ("b", "y2", "update", 1),
        ("c", "z", "delete", 2),
        ("d", "w", "insert", 2),
    ]
    changes_df = changes(spark, *rows)
    assert index.apply_changes(changes_df) == {"rows": 4, "deleted": 1, "embedded": 2}
    assert index.apply_changes(changes_df) == {"rows": 0, "deleted": 0, "embedded": 0}
    assert embedded_count.value == 3 + 2
    assert read_indexed_texts(index) == {"a": "x", "b": "y2", "d": "w"}
    assert index.read().filter("embedding IS NULL OR week != 2").isEmpty()


def test_compaction_preserves_tombstones(spark, store):
    index = SearchIndex(store).create_if_absent(documents(spark, a="x"))
    index.apply_changes(
        changes(spark, ("a", None, "delete", 5), ("unknown", None, "delete", 5))
    )
    initial_base = index.table._latest().base
    for version in (1, 2):
        index.apply_changes(changes(spark, ("other", None, "delete", version)))
    assert index.table._latest().base != initial_base
    index.apply_changes(
        changes(spark, ("a", "late", "update", 4), ("unknown", "late", "insert", 4))
    )
    assert read_indexed_texts(index) == {}
    index.apply_changes(changes(spark, ("a", "again", "insert", 6)))
    assert read_indexed_texts(index) == {"a": "again"}


def test_sync_repairs_index_after_external_writes(spark, store):
    source = store.table(KNOWLEDGE_BASE)
    source.replace(documents(spark, a="x", b="y"))
    index = SearchIndex(store).create_if_absent(documents(spark, a="x", stray="z"))
    assert index.sync(source) == {"rows": 2, "deleted": 1, "embedded": 1}
    index.apply_changes(changes(spark, ("a", "edited", "update", 99)))
    index.sync(source)
    assert read_indexed_texts(index) == {"a": "x", "b": "y"}


def test_sync_detects_recreated_source_table(spark, store):
    index = SearchIndex(store)
    for texts in ({"a": "x"}, {"b": "y"}):
        _, source = bootstrap(store, recreate_documents=True)
        assert source.read().isEmpty()
        source.replace(documents(spark, **texts))
        index.sync(source)
        assert read_indexed_texts(index) == texts


def test_follow_catalog_table_embeds_only_changes_and_rejects_invalid_ids(spark, store):
    index = SearchIndex(store)
    source_name = f"{create_scratch_schema(spark)}.notes"

    def overwrite_and_sync(df):
        df.selectExpr("'ignored' AS version", "*").write.saveAsTable(
            source_name, mode="overwrite"
        )
        return index.follow(source_name)

    assert overwrite_and_sync(documents(spark, a="x", b="y", c="z")) == {
        "rows": 3,
        "deleted": 0,
        "embedded": 3,
    }
    updated_df = documents(spark, b="y2", d="w").union(
        create_df(spark, "kb_documents", [("a", None, "B", "memo", "x")])
    )
    assert overwrite_and_sync(updated_df) == {"rows": 4, "deleted": 1, "embedded": 2}
    version = index.table.version
    assert overwrite_and_sync(updated_df) == {"rows": 0, "deleted": 0, "embedded": 0}
    for invalid_rows in ([(None,)], [("e",), ("e",)]):
        with pytest.raises(ValueError, match="null or repeated id"):
            overwrite_and_sync(create_df(spark, "kb_documents", invalid_rows))
    assert (index.table.version, read_indexed_texts(index)) == (
        version,
        {"a": "x", "b": "y2", "d": "w"},
    )
    assert index.search("x", 1).first()[:3] == (1, 1.0, "a")


def test_filters_apply_before_ranking(spark, store):
    rows = [
        ("a", 1, "A", "warehouse", "dock"),
        ("b", 1, "B", "warehouse", "dock dock"),
        ("c", 2, None, "memo", "gate"),
    ]
    index = SearchIndex(store).create_if_absent(
        create_df(spark, "kb_documents", [*rows, ("d", 2, None, "memo", "?")])
    )

    def search_top_k(k, **filters):
        return collect_sorted_rows(
            index.search("Dock!", k, filters).select("rank", "id", "score")
        )

    assert search_top_k(10) == [(1, "a", 1.0), (2, "b", 1.0), (3, "c", 0.0)]
    assert search_top_k(1, doc_type="memo") == [(1, "c", 0.0)]
    assert search_top_k(1, week=1, warehouse="B") == [(1, "b", 1.0)]
    assert search_top_k(0) == search_top_k(3, week=9) == []
    with pytest.raises(ValueError, match="id"):
        search_top_k(1, id="a")
