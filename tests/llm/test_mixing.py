import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dockcast.llm import mixing
from dockcast.llm.mixing import SourceMix, cycle_weights, allocate_budget
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, table, split_words

WEIGHTS = pa.schema(
    {"source": pa.string(), "weight": pa.float64(), "source_size": pa.int64()}
)


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def assert_near_targets(plan_rows, weights, total_share, max_epochs):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(
        sizes, weights, total_share * sum(sizes.values()), max_epochs
    ).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size
            and abs(row.copies - target / sizes[source]) < 1
            for row in rows
        )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "a", "B", "é", "𠮷", "ｚ", None], [20, 3, 4, 1, 9, 2, 2], k=1_500
    )
    return table(
        spark,
        DOCUMENTS,
        [
            (doc_id, "word " * rng.randrange(80), source)
            for doc_id, source in enumerate(sources)
        ],
    )


@pytest.mark.parametrize(
    "budget, expected",
    [(30, [10, 10, 10]), (150, [20, 60, 70]), (9_000, [20, 60, 2_000])],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, budget, expected
):
    sources = table(
        spark,
        WEIGHTS,
        [("a", 1, 10), ("b", 1, 30), ("c", 1, 1_000), ("d", 0, 5), ("e", 9, 0)],
    )
    assert [
        row[-1] for row in collect_sorted_rows(allocate_budget(sources, budget, 2))
    ] == pytest.approx([*expected, 0, 0])


@pytest.mark.parametrize("total_share, max_epochs", [(1.5, 2), (0.3, 4), (2.0, 2.5)])
def test_each_source_is_within_half_a_document_of_its_target(
    documents, total_share, max_epochs
):
    weights = cycle_weights(documents, [3, 1, 2])
    expected_weights = {"B": 3, "a": 1, "hot": 2, "é": 3, "ｚ": 1, "𠮷": 2, None: 3}
    assert dict(collect_sorted_rows(weights)) == expected_weights
    plan_rows = SourceMix(total_share, max_epochs).plan(documents, weights).collect()
    assert_near_targets(plan_rows, expected_weights, total_share, max_epochs)


def test_mix_matches_plan_and_is_deterministic_per_seed(
    documents, large_plans, monkeypatch
):
    weights = cycle_weights(documents, [1])
    plan_rows = collect_sorted_rows(SourceMix().plan(documents, weights))
    assert collect_sorted_rows(SourceMix(seed=1).plan(documents, weights)) != plan_rows
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(SourceMix().plan(documents.repartition(5), weights))
        == plan_rows
    )
    mixed = SourceMix().apply(documents, weights)
    assert Counter(row[0] for row in collect_sorted_rows(mixed)) == +Counter(
        {row[0]: row[5] for row in plan_rows}
    )


def test_handles_edge_case_rows_invalid_weights_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, "odd")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "word " * 500_000])
    ]
    rows += [(None, "no id", None), (20, "twice", None), (20, "twice", None)]
    excluded_rows = [
        (30, None, "wordless"),
        (31, "x", "unlisted"),
        (32, "x", "nan"),
        (33, "x", "negative"),
    ]
    weights = [
        ("odd", 1),
        (None, 1),
        (None, 2),
        ("wordless", 1),
        ("nan", float("nan")),
        ("negative", -1),
        ("gone", 5),
    ]
    weights = table(spark, WEIGHTS, [*weights, ("odd", None)])
    conflicting_cols = [
        f"'mine' AS {name}" for name in ("size", "quota", "draw", "copies", "weight")
    ]
    documents = table(spark, DOCUMENTS, rows + excluded_rows).selectExpr(
        "*", *conflicting_cols
    )
    mix = SourceMix(9, max_epochs=2)
    assert Counter(collect_sorted_rows(mix.apply(documents, weights))) == Counter(
        (*row, *["mine"] * 5) for row in rows * 2
    )
    sizes = Counter(
        collect_sorted_rows(mix.plan(documents, weights).select("doc_id", "size"))
    )
    assert sizes == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows + excluded_rows
    )
    empty_df = table(spark, DOCUMENTS, [])
    assert mix.plan(empty_df, cycle_weights(empty_df, [1])).collect() == []
