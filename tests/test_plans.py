"""Physical plan checks that catch performance problems small test tables would not reveal."""

import re

import pytest

from dockcast.registry import all_queries
from dockcast.search.queries import get_or_build_snapshot_index
from dockcast.sources.catalog import KNOWLEDGE_BASE
from dockcast.sources.inputs import read_inputs
from tests.helpers import get_query_plan, settings

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "forecast_features",
        "warehouse_documents",
        "backlog_carryover",
        "overflow_streaks",
        "fit_seasonal_model",
    ],
)
def test_feed_is_deduplicated_before_single_shuffle_by_warehouse(
    spark, data_dir, large_plans, name
):
    feed_plan = get_query_plan(QUERIES[name](spark, data_dir)).partition("FileScan")[0]
    shuffle_keys = [
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", feed_plan)
    ]
    assert shuffle_keys == ["warehouse", "warehouse, week"]
    assert "partial_max_by" in feed_plan.rpartition("Exchange")[2]
    assert "Python" not in feed_plan


def test_scan_pushes_down_week_filter_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(QUERIES["warehouse_week_grid"](spark, data_dir))
    assert "GreaterThanOrEqual(week,43)" in plan and "issued_at" not in plan


def test_search_pushes_down_filters_and_shuffles_only_hits(data_dir, store):
    plan = get_query_plan(
        get_or_build_snapshot_index(store, data_dir).search(
            "dock", filters={"week": 30}
        )
    )
    assert "EqualTo(week,30)" in plan
    assert "Exchange" not in plan.partition("MapInArrow")[2]


@pytest.mark.parametrize("name", ["top_utilized_warehouses", "retrieval_coverage"])
def test_top_k_per_week_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit \[week.*Partial",
        get_query_plan(QUERIES[name](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name", ["generate_capacities", "generate_forecast", "embed_text"]
)
def test_row_wise_transformations_do_not_shuffle(spark, data_dir, name):
    assert "Exchange" not in get_query_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    ["rank_hits", "hit_previews", "build_context", "rag_messages", "retrieval_reach"],
)
def test_responses_are_parsed_once(spark, data_dir, name):
    assert get_query_plan(QUERIES[name](spark, data_dir)).count("from_json(") == 1


def test_small_key_lookup_does_not_shuffle_table(spark, data_dir, store):
    documents_df, changes_df = read_inputs(
        spark, data_dir, "kb_documents", "kb_changes"
    )
    table = store.table(KNOWLEDGE_BASE)
    table.replace(documents_df)
    assert "hashpartitioning" not in get_query_plan(
        table.entries(changes_df.select("id"))
    )
