"""Tests for forecast features, scenarios and documents, with hand-computed expected results."""

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from dockcast.functions.weeks import Calendar
from dockcast.operators import documents, forecasts, scenarios, skew
from dockcast.search import prompts
from tests.helpers import create_df, get_query_plan, collect_sorted_rows

FORECAST_COLUMNS = {"warehouse": "string", "week": "int", "forecast": "int"}

# Inputs: warehouse, week, forecast. Expected: previous forecast, status, band, trend, formatted utilization.
BOUNDARY_CASES = [
    ("A", 1, 70_000, None, "normal", None, None, "70%"),
    ("A", 2, 84_000, 70_000, "normal", None, "stable", "84%"),
    ("A", 3, 67_200, 84_000, "normal", "under", "stable", "67%"),
    ("A", 4, 90_000, 67_200, "normal", None, "increase", "90%"),
    ("B", 1, 90_001, None, "high", "near", None, "90%"),
    ("B", 2, 100_000, 90_001, "high", "near", "stable", "100%"),
    ("B", 3, 100_001, 100_000, "overflow", "over", "stable", "100%"),
    ("B", 4, 110_000, 100_001, "overflow", "over", "stable", "110%"),
    ("C", 1, 110_001, None, "critical_overflow", "over", None, "110%"),
    ("C", 2, 12_500, 110_001, "normal", "under", "decrease", "12%"),
    ("C", 4, 37_500, 12_500, "normal", "under", "increase", "38%"),
]


@pytest.fixture(scope="module")
def featured(spark):
    volumes = create_df(spark, FORECAST_COLUMNS, [*BOUNDARY_CASES, ("Unlisted", 1, 5)])
    return forecasts.features(
        volumes, create_df(spark, "capacities", [(name, 100_000) for name in "ABC"])
    )


def test_thresholds_are_exclusive(featured):
    assert collect_sorted_rows(
        featured.select(*FORECAST_COLUMNS, "prev_forecast", "status")
    ) == [row[:5] for row in BOUNDARY_CASES]
    banded = forecasts.filter_to_capacity_bands(featured).select(
        "warehouse", "week", "band", "trend"
    )
    assert collect_sorted_rows(banded) == [
        row[:2] + row[5:7] for row in BOUNDARY_CASES if row[5]
    ]


def test_renders_warehouse_text(featured):
    texts = {
        (row.warehouse, row.week): row.text
        for row in documents.with_warehouse_text(featured).collect()
    }
    assert all(f"Utilization: {row[-1]}." in texts[row[:2]] for row in BOUNDARY_CASES)
    assert texts["A", 1] == (
        "Week 1 - Warehouse A\n\n"
        "Forecasted inbound volume: 70,000 units.\nCapacity: 100,000 units.\nUtilization: 70%.\n\n"
        "This warehouse is operating within capacity limits."
    )
    assert texts["B", 3] == (
        "Week 3 - Warehouse B\n\n"
        "Forecasted inbound volume: 100,001 units.\nCapacity: 100,000 units.\nUtilization: 100%.\n\n"
        "This warehouse exceeds its capacity.\n\n"
        "Inbound volume is relatively stable compared to last week."
    )


def test_renders_network_summary_text(featured):
    assert dict(
        collect_sorted_rows(
            documents.network_summaries(featured).select("week", "text")
        )
    )[2] == (
        "Week 2 - Network Summary\n\n"
        "Warehouses over capacity:\nNone\n\nWarehouses near capacity:\nB\n\nUnderutilised warehouses:\nC"
    )


def test_oversized_summary_error_mentions_summary_parts_option(featured, monkeypatch):
    monkeypatch.setattr(skew, "LARGEST_TEXT_BYTES", 4)
    with pytest.raises(PySparkException, match="summary_parts"):
        documents.knowledge_base(featured).collect()


def count_listed_names(summaries):
    bands = (
        (row.week, *band.split(":\n"))
        for row in summaries
        for band in row.text.split("\n\n")[1:]
    )
    return Counter(
        (week, band, name)
        for week, band, names in bands
        for name in names.split(", ")
        if name != "None"
    )


@pytest.fixture(scope="module")
def large_network(spark):
    warehouses = spark.range(1_200).selectExpr(
        "int(id % 2) AS week",
        "concat('Site ', id, repeat('é', if(id = 500, 900, id % 70))) AS warehouse",
        "array(0.1D, 0.8D, 0.95D, 2D, 2D)[id % 5] AS utilization",
    )
    return warehouses.union(spark.sql("SELECT 7, 'Comfortable', 0.8D"))


def test_summaries_split_by_part_count_list_each_warehouse_once(large_network):
    parts = documents.network_summaries(large_network, n_parts=3).collect()
    assert {row.part for row in parts} == {1, 2, 3}
    assert all(
        row.text.startswith(
            f"Week {row.week} - Network Summary (part {row.part} of 3)\n\n"
        )
        for row in parts
    )
    assert (
        count_listed_names(parts)
        == count_listed_names(documents.network_summaries(large_network).collect())
        != {}
    )


def test_summaries_split_by_size_respect_limit_and_list_each_warehouse_once(
    large_network, large_plans
):
    parts = documents.size_limited_summaries(large_network, characters=800).collect()
    assert count_listed_names(parts) == count_listed_names(
        documents.network_summaries(large_network).collect()
    )
    assert [len(count_listed_names([row])) for row in parts if len(row.text) > 800] == [
        1
    ]
    weekly_part_numbers = [
        sorted(row.part for row in parts if row.week == week) for week in (0, 1, 7)
    ]
    assert all(
        numbers == list(range(1, len(numbers) + 1)) for numbers in weekly_part_numbers
    ) and weekly_part_numbers[2] == [1]
    assert sum(len(row.text) for row in parts) > 0.7 * 800 * len(parts)


def test_context_parts_respect_size_limit_and_concatenate_to_full_context(
    spark, large_plans
):
    lengths = [0, 100, 101, 5_000, *(i * 7 % 60 for i in range(300))]
    rows = [
        (f"{i:03}", i % 2, None, None, "é" * length) for i, length in enumerate(lengths)
    ]
    kb_documents = create_df(spark, "kb_documents", rows)
    parts = collect_sorted_rows(
        prompts.week_context_parts(kb_documents, characters=100)
    )
    assert sorted(
        (count, len(text)) for *_, count, text in parts if len(text) > 100
    ) == [(1, 101), (1, 5_000)]
    for week, n_documents, context in collect_sorted_rows(
        prompts.week_contexts(kb_documents)
    ):
        _, part_numbers, counts, texts = zip(
            *(part for part in parts if part[0] == week)
        )
        assert part_numbers == tuple(range(1, len(part_numbers) + 1))
        assert (sum(counts), "\n\n".join(texts)) == (n_documents, context)


def test_lists_warehouse_names_in_code_point_order(spark, large_plans):
    names = ["Zug", "dock", "Äpfel", "Ａ", "𠮷"]
    df = create_df(
        spark, FORECAST_COLUMNS, [(name, 1) for name in reversed(names)]
    ).selectExpr("*", "2D AS utilization")
    assert collect_sorted_rows(documents.list_warehouses_by_band(df)) == [
        (1, 5, names, [], [])
    ]


def test_scenario_rules_apply_in_id_order_and_truncate_each_step(spark):
    volumes = create_df(
        spark,
        FORECAST_COLUMNS,
        [("A", 52, 45_000), ("A", 51, 3), ("B", 52, 3), ("C", 52, 9), ("D", 52, 9)],
    )
    rules = [
        ("A", 0, 1.4),
        ("A", -1, 0.5),
        ("A", -1, 2.0),
        ("B", 0, 2.0),
        ("B", 0, 0.5),
    ]
    rules += [("C", 0, 1e300), ("C", 0, 0.5)]
    rules = create_df(
        spark,
        "scenario_rules",
        [(rule_id, "s", *rule) for rule_id, rule in enumerate(rules)][::-1],
    )
    adjusted = scenarios.apply_scenarios(volumes, rules).select(
        *FORECAST_COLUMNS, "rules_applied"
    )
    assert collect_sorted_rows(adjusted) == [
        ("A", 51, 2, 2),
        ("A", 52, 62_999, 1),
        ("B", 52, 3, 2),
        ("C", 52, 2**30 - 1, 2),
        ("D", 52, 9, 0),
    ]


@pytest.mark.parametrize(
    "apply", [scenarios.apply_scenarios, scenarios.apply_each_scenario]
)
def test_long_rule_chain_applies_in_order_without_python_udf(spark, large_plans, apply):
    factors = [1.5, 0.6669, 1.0001] * 10_000
    expected_units = 45_000
    for factor in factors:
        expected_units = int(expected_units * factor)
    rules = [
        (rule_id, "s", "A", 0, factor) for rule_id, factor in enumerate(factors)
    ] + [(-1, "s", "B", 0, 0.5)]
    volumes = create_df(spark, FORECAST_COLUMNS, [("A", 52, 45_000), ("B", 52, 9)])
    adjusted = apply(volumes, create_df(spark, "scenario_rules", rules).repartition(5))
    assert collect_sorted_rows(
        adjusted.select("warehouse", "forecast", "rules_applied")
    ) == [("A", expected_units, 30_000), ("B", 4, 1)]
    assert not re.search("Python|Arrow", get_query_plan(adjusted).partition("Scan")[0])


def test_calendar_does_not_wrap(spark):
    grid = forecasts.build_week_grid(
        create_df(spark, "warehouses", [("A",)]),
        create_df(spark, FORECAST_COLUMNS, []),
        Calendar(end_week=1),
    )
    assert [week for (week,) in collect_sorted_rows(grid.select("week"))] == list(
        range(-8, 2)
    )


def test_calendar_requires_at_least_one_week():
    with pytest.raises(ValueError, match="at least one week"):
        Calendar(n_weeks=0)


def test_document_filters(spark):
    kb_documents = create_df(
        spark,
        "kb_documents",
        [("a", 1, "A", "warehouse"), ("b", 1, None, "memo"), ("c", 2, "A", "memo")],
    )

    def get_ids(**filters):
        return "".join(
            row[0]
            for row in collect_sorted_rows(
                documents.filter_documents(kb_documents, filters)
            )
        )

    assert (get_ids(), get_ids(week=1), get_ids(warehouse="A", doc_type="memo")) == (
        "abc",
        "ab",
        "c",
    )
    assert (get_ids(warehouse=None), get_ids(warehouse="a")) == ("b", "")
    with pytest.raises(ValueError, match="text"):
        get_ids(text="x")
