"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest

from dockcast.llm.markov import MarkovRatio
from dockcast.llm.queries import URL_RULES
from dockcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlFilter,
    UrlRule,
    apply_rules,
    fit_platt_scaling,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_prose, table

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "verdict": pa.string()})


def reference_log_likelihood(examples, text, order, min_context):
    def get_transitions(text):
        padded = "\x02" * order + text + "\x03"
        return [
            ([padded[end - n : end] for n in range(order + 1)], padded[end])
            for end in range(order, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for contexts, character in (
        transition for example in examples for transition in get_transitions(example)
    ):
        for context in contexts:
            transition_counts[context][character] += 1
    log_likelihood = 0
    for contexts, character in get_transitions(text):
        probability = 1 / 256
        for counts in (
            transition_counts[context]
            for context in contexts
            if transition_counts[context].total() >= min_context
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(text) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/#y",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("://com/de/a://org/", "com", "/de/a://org/", "com/de/", BLOCK),
        ("ftp://É\n.com/fr/\nx", "É\n.com", "/fr/\nx", "com/fr/", ALLOW),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = table(
        spark, PAGES, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    result = apply_rules(pages, URL_RULES).select(
        "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in collect_sorted_rows(result)] == cases


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = UrlRule(ALLOW, "a.net", "/"), UrlRule(BLOCK, "net", "/xy")
    assert (
        apply_rules(table(spark, PAGES, [(1, "http://a.net/xyz")]), rules)
        .first()
        .verdict
        == BLOCK
    )


@pytest.mark.parametrize("broadcast_windows", [1, 50, 10_000])
def test_log_ratios_match_witten_bell_reference(spark, large_plans, broadcast_windows):
    rng = random.Random(1)
    accepted, rejected = (
        ["".join(rng.choices(alphabet, k=12)) for _ in range(30)]
        for alphabet in ("aab./𠮷", "bc.-1")
    )
    schema = pa.schema({"text": pa.string(), "rejected": pa.bool_()})
    examples = table(
        spark, schema, [(text, text in rejected) for text in accepted + rejected]
    )
    models = replace(
        MarkovRatio.fit(examples, order=3), broadcast_windows=broadcast_windows
    )
    texts = ["", "unseen", accepted[0], rejected[0], "a𠮷.bc-1" * 50]
    scores = models.score(
        table(
            spark, pa.schema({"key": pa.int64(), "text": pa.string()}), enumerate(texts)
        )
    )
    expected = [
        reference_log_likelihood(rejected, t, 3, 3)
        - reference_log_likelihood(accepted, t, 3, 3)
        for t in texts
    ]
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        expected, abs=1e-6
    )


def test_model_classifies_unseen_urls_unless_overridden_by_rule(spark):
    rng = random.Random(2)

    def generate_page(page_id):
        if page_id % 4:
            return (
                page_id,
                f"https://{generate_prose(rng, 1)}.example/articles/{generate_prose(rng, 3).replace(' ', '-')}",
                ALLOW,
            )
        return (
            page_id,
            f"http://{generate_prose(rng, 1)}-win{rng.randrange(999)}.example/go.php?id={rng.randrange(9999)}",
            BLOCK,
        )

    model = UrlFilter.fit(table(spark, PAGES, map(generate_page, range(400))))
    test_pages = [generate_page(page_id) for page_id in range(400, 600)]
    allowlisted_page = (600, "http://bace-win7.example/go.php?id=12", ALLOW)
    result = model.judge(
        table(spark, PAGES, [*test_pages, allowlisted_page]),
        [UrlRule(ALLOW, "bace-win7.example")],
    )
    assert collect_sorted_rows(result.select(*PAGES.names)) == [
        *test_pages,
        allowlisted_page,
    ]
    probabilities = [
        value
        for _, value in collect_sorted_rows(
            result.select("page_id", "block_probability")
        )
    ]
    assert probabilities.pop() > 0.5 and sum(probabilities) == pytest.approx(50, abs=5)


def test_platt_scaling_recovers_logistic_curve_and_handles_degenerate_scores():
    curve = [
        (score / 10, 1 / (1 + math.exp(1 - 3 * score / 10))) for score in range(-20, 21)
    ]
    bins = [
        (score, round(1e6 * (1 - probability)), round(1e6 * probability))
        for score, probability in curve
    ]
    assert fit_platt_scaling(bins) == pytest.approx((3, -1), abs=0.01)
    slope, intercept = fit_platt_scaling([(-2.0, 10**9, 0), (3.0, 0, 10**7)])
    assert -2 * slope + intercept < -5 and 3 * slope + intercept > 5
    slope, intercept = fit_platt_scaling([(1.0, 300, 100)])
    assert slope + intercept == pytest.approx(math.log(1 / 3), abs=0.05)


def test_preserves_edge_case_rows_and_allows_all_urls_without_labels(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.net/"),
        (2, "http://a.net/"),
        (3, "http://a.net/" + "xy" * 100_000),
    ]
    colliding_columns = [
        f"'mine' AS {name}" for name in ("key", "text", "window", "host", "log_ratio")
    ]
    pages = table(spark, PAGES, rows).selectExpr("*", *colliding_columns)
    untrained = UrlFilter.fit(pages)
    result = untrained.judge(pages).select(
        "page_id", "url", "verdict", "block_probability", "key", "text"
    )
    assert collect_sorted_rows(result) == [
        (*row, ALLOW, 0.5, "mine", "mine") for row in rows
    ]
    assert untrained.judge(table(spark, PAGES, [])).collect() == []
