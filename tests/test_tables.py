import random
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from dockcast.operators import skew
from dockcast.operators.changes import compare
from dockcast.plans.incremental import merge_revisions
from dockcast.plans.refresh import store_documents, store_forecasts
from dockcast.sources.catalog import KNOWLEDGE_BASE, bootstrap, create_scratch_schema
from dockcast.sources.inputs import conform
from dockcast.sources.tables import Table, TableSpec
from dockcast.sources.workspace import Workspace
from tests.helpers import (
    SimulatedJobFailure,
    create_df,
    collect_sorted_rows,
    stop_before_commit,
)

COLUMNS = {"id": "int", "label": "string"}
ITEMS = TableSpec("items", COLUMNS, ("id",), change_feed=True)


def replay_change_feed(table):
    state = {}
    for id, label, change_type, _ in table.changes().orderBy("version").collect():
        assert (id in state) == (change_type != "insert")
        if change_type == "delete":
            del state[id]
        else:
            state[id] = label
    return sorted(state.items())


def test_write_sequence_matches_dict_model(spark, store):
    rng = random.Random(1)
    table = store.table(ITEMS)
    expected = {}
    snapshots = []
    bases = set()
    for operation in [
        "upsert",
        "insert_new",
        "upsert",
        "upsert",
        "upsert",
        "replace",
        "insert_new",
        "replace",
    ]:
        rows = {id: rng.choice(["a", "b", None]) for id in rng.sample(range(20), 8)}
        getattr(table, operation)(create_df(spark, COLUMNS, rows.items()))
        expected = {
            "replace": rows,
            "upsert": expected | rows,
            "insert_new": rows | expected,
        }[operation]
        snapshots.append((table.read(), sorted(expected.items())))
        bases.add(table._latest().base)
        assert collect_sorted_rows(spark.table(table.name)) == sorted(expected.items())
    # Three bases come from full writes and one from a merge that compacted the recent rows.
    assert (table.version, len(bases)) == (8, 4)
    assert replay_change_feed(table) == sorted(expected.items())
    assert all(collect_sorted_rows(snapshot) == rows for snapshot, rows in snapshots)


def test_upsert_writes_only_changed_rows(spark, store):
    table = store.table(ITEMS)
    table.replace(create_df(spark, COLUMNS, [(1, "a"), (2, None), (3, "c")]))
    updates_df = create_df(spark, COLUMNS, [(2, None), (3, "d")])
    assert (table.upsert(updates_df)["rows"], table.version) == (1, 2)
    assert (table.upsert(updates_df)["rows"], table.version) == (0, 2)


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table(ITEMS)
    table.replace(create_df(spark, COLUMNS, [(1, "a")]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "id", "if(id = 99, raise_error('stop'), 'b') AS label"
            )
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(1, "a")]
    )


def test_rerun_repairs_view_not_registered_after_commit(spark, store, monkeypatch):
    table = store.table(ITEMS)
    df = create_df(spark, COLUMNS, [(1, "a")])
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_register", lambda *_: None)
        table.upsert(df)
    table.upsert(df)
    assert collect_sorted_rows(spark.table(table.name)) == [(1, "a")]


def test_replace_overwrites_schema(spark, store):
    store.table(TableSpec("items", {"id": "bigint"}, ("id",))).replace(spark.range(3))
    table = store.table(ITEMS)
    assert table.replace(
        create_df(spark, COLUMNS, [(1, "a"), (2, None)]), labelled="label IS NOT NULL"
    ) == {
        "rows": 2,
        "labelled": 1,
    }
    assert spark.table(table.name).dtypes == list(COLUMNS.items())
    assert collect_sorted_rows(spark.table(table.name)) == [(1, "a"), (2, None)]


def test_failed_schema_change_preserves_existing_rows(spark, store):
    original_table = store.table(TableSpec("items", {"id": "bigint"}, ("id",)))
    original_table.replace(spark.range(2))
    with stop_before_commit("items"), pytest.raises(SimulatedJobFailure):
        store.table(ITEMS).replace(create_df(spark, COLUMNS, [(1, "a")]))
    assert (
        collect_sorted_rows(original_table.read())
        == collect_sorted_rows(spark.table(original_table.name))
        == [(0,), (1,)]
    )


def test_create_restores_dropped_view_from_table_directory(spark, store):
    table = store.table(ITEMS)
    table.replace(create_df(spark, COLUMNS, [(1, "a"), (2, "b")]))
    table.upsert(create_df(spark, COLUMNS, [(2, "c")]))
    spark.sql(f"DROP VIEW {table.name}")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.create().name))
        == [(1, "a"), (2, "c")]
    )


@pytest.fixture
def owned_store(spark):
    """Return a store whose schema already contains managed tables created outside dockcast."""
    schema = create_scratch_schema(spark)
    create_df(spark, "forecasts", [(1, "A", 1, 5)] * 2).write.saveAsTable(
        f"{schema}.forecast_data"
    )
    create_df(spark, "kb_documents", [("theirs",)]).write.saveAsTable(
        f"{schema}.knowledge_base"
    )
    spark.range(3).write.saveAsTable(f"{schema}.unrelated")
    return Workspace.fresh(spark, prod=f"spark_catalog.{schema}").store("prod")


def test_bootstrap_reuses_existing_managed_tables(spark, owned_store):
    for _ in range(2):
        forecasts, documents = bootstrap(owned_store)
        assert (
            collect_sorted_rows(forecasts.read())
            == collect_sorted_rows(spark.table(forecasts.name))
            == [(1, "A", 1, 5, None)] * 2
        )
        assert (
            documents.read().count() == 1
            and documents.has_change_feed
            and not forecasts.has_change_feed
        )
    with pytest.raises(ValueError, match="Replace it once"):
        merge_revisions(
            owned_store,
            create_df(spark, "forecasts", []),
            create_df(spark, "capacities", []),
        )


@pytest.mark.parametrize("step", ["_commit", "_register", "_view"])
def test_replacing_managed_tables_recovers_from_failure_without_data_loss(
    spark, owned_store, step
):
    volumes = create_df(spark, "forecasts", [(1, "B", 2, 50)])
    capacities = create_df(spark, "capacities", [("B", 100)])
    forecasts, documents = bootstrap(owned_store)
    with mock.patch.object(Table, step, side_effect=SimulatedJobFailure), pytest.raises(
        SimulatedJobFailure
    ):
        store_forecasts(owned_store, volumes, capacities)
    store_forecasts(owned_store, volumes, capacities)
    store_documents(owned_store)
    assert collect_sorted_rows(spark.table(forecasts.name)) == [
        (2, "B", 50, 100, None, None, 0.5, "normal")
    ]
    assert spark.table(documents.name).count() == 2 and documents.has_change_feed
    assert collect_sorted_rows(
        documents.changes().filter("change_type != 'insert'").select("id")
    ) == [("theirs",)]
    managed_tables = {
        table.name
        for table in spark.catalog.listTables(owned_store.schema)
        if table.tableType == "MANAGED"
    }
    assert sorted(
        spark.table(f"{owned_store.schema}.{name}").count() for name in managed_tables
    ) == [1, 2, 3]


def test_bootstrap_enables_change_feed_and_preserves_rows(spark, store):
    table_without_feed = store.table(
        TableSpec(KNOWLEDGE_BASE.name, KNOWLEDGE_BASE.columns, KNOWLEDGE_BASE.key)
    )
    table_without_feed.replace(create_df(spark, "kb_documents", [("a",)]))
    assert not table_without_feed.has_change_feed
    forecasts, documents = bootstrap(store)
    assert documents.has_change_feed and not forecasts.has_change_feed
    assert documents.read().count() == 1


def test_tables_are_isolated_per_environment(spark, workspace):
    workspace.store("acc").table(ITEMS).replace(create_df(spark, COLUMNS, [(1, "a")]))
    assert workspace.store("prod").table(ITEMS).create().read().count() == 0
    with pytest.raises(ValueError, match="staging"):
        workspace.store("staging")


@pytest.mark.parametrize(
    "root, name", [("relative/folder", "planning"), ("/data", "two words")]
)
def test_workspace_rejects_relative_root_or_invalid_name(spark, root, name):
    with pytest.raises(ValueError):
        Workspace(spark, root, name)


def test_conform_is_strict_by_default(spark):
    raw_df = create_df(
        spark, {"label": "string", "id": "string"}, [("a", " 31.0 "), ("b", "wk 3")]
    )
    assert collect_sorted_rows(conform(raw_df, COLUMNS, lenient=True)) == [
        (None, "b"),
        (31, "a"),
    ]
    with pytest.raises(PySparkException):
        conform(raw_df, COLUMNS).collect()


@pytest.mark.parametrize(
    "sieve_words, most_joined", [(2**20, 400), (1, 5_000)], ids=["roomy", "full"]
)
def test_replace_joins_only_rows_whose_key_may_exist(
    spark, store, monkeypatch, sieve_words, most_joined
):
    table, joined_counts = store.table(ITEMS), []

    def count_and_compare(old_df, new_df, *args):
        joined_counts.append(new_df.count())
        return compare(old_df, new_df, *args)

    monkeypatch.setattr(skew, "SIEVE_WORDS", sieve_words, raising=False)
    monkeypatch.setattr("dockcast.sources.tables.compare", count_and_compare)
    table.replace(create_df(spark, COLUMNS, [(id, "a") for id in range(-100, 200)]))
    rows = [(id, "a" if id % 2 else None) for id in range(5_000)]
    assert table.replace(create_df(spark, COLUMNS, rows)) == {"rows": 5_000}
    assert 200 <= sum(joined_counts) <= most_joined
    assert collect_sorted_rows(table.read()) == replay_change_feed(table) == rows
    counts = table.changes(after=1).groupBy("change_type").count()
    assert collect_sorted_rows(counts) == [
        ("delete", 100),
        ("insert", 4_800),
        ("update", 100),
    ]


def test_replace_counts_new_and_existing_rows_and_cleans_up_scratch(spark, store):
    table = store.table(ITEMS)
    table.replace(create_df(spark, COLUMNS, [(id, "a") for id in range(-10, 10)]))
    rows = [(id, "b") for id in range(200)]
    counts = table.replace(
        create_df(spark, COLUMNS, rows),
        even="id % 2 = 0",
        updated="change_type = 'update'",
    )
    assert counts == {"rows": 200, "even": 100, "updated": 10}
    assert (
        collect_sorted_rows(spark.table(table.name))
        == replay_change_feed(table)
        == rows
    )
    folders = {folder.name for folder in Path(urlparse(table.folder).path).iterdir()}
    assert folders == {"_releases", table._release(1).base, table._release(2).base}


@pytest.mark.parametrize(
    "old, new, changes",
    [
        ([], [], []),
        ([], [(1, "a")], [(1, "a", "insert")]),
        ([(1, "a")], [], [(1, "a", "delete")]),
        ([(1, None), (2, "a")], [(1, None), (2, None)], [(2, None, "update")]),
        ([(None, "a"), (1, "a")], [(None, "a"), (1, "a")], [(None, "a", "insert")]),
        (
            [(1, "a")] * 2,
            [(1, ""), (2, "b")] * 2,
            [(1, "", "update")] * 2 + [(2, "b", "insert")] * 2,
        ),
    ],
    ids=[
        "both empty",
        "old empty",
        "new empty",
        "null labels",
        "null ids",
        "repeated ids",
    ],
)
def test_replacing_managed_table_handles_empty_inputs_nulls_and_duplicates(
    spark, old, new, changes
):
    schema = create_scratch_schema(spark)
    create_df(spark, COLUMNS, old).write.saveAsTable(f"{schema}.items")
    table = Workspace.fresh(spark, dev=schema).store().table(ITEMS)
    assert table.replace(create_df(spark, COLUMNS, new)) == {"rows": len(new)}
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(create_df(spark, COLUMNS, new))
    )
    assert collect_sorted_rows(table.changes().drop("version")) == changes


def test_read_with_changes_preserves_change_types_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr("dockcast.sources.tables._FEW_RECENT", 0)
    table = store.table(ITEMS)
    expected = {id: (id, "a", None) for id in range(3)}
    table.replace(create_df(spark, COLUMNS, expected.values()))
    initial_base = table._latest().base
    for change in [
        (0, "b", "update"),
        (1, "a", "delete"),
        (7, "c", "insert"),
        (8, None, "insert"),
    ]:
        table.merge(create_df(spark, {**COLUMNS, "change_type": "string"}, [change]))
        expected[change[0]] = change
        assert collect_sorted_rows(table.read_with_changes(after=1)) == [
            row for row in expected.values() if row[2] != "delete"
        ]
    assert table._latest().base != initial_base
