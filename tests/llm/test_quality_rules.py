import random
import re
from collections import Counter

import numpy as np

from dockcast.llm.decision_list import Condition, SequentialCovering, Rule
from dockcast.llm.quality_rules import QualityRules
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
    split_words,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "<𠮷>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_prose(rng, 200_000) + " x y z x y z x y",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    result = QualityRules().judge(create_documents_df(spark, texts))
    assert collect_sorted_rows(result.select("doc_id", *COUNTS)) == [
        (i, *reference_counts(text)) for i, text in enumerate(texts)
    ]


def test_thresholds_are_inclusive(spark):
    filler = [f"w{i}" for i in range(40)]
    texts = [" ".join(words) for words in (filler[:9], filler[:10])]
    texts += [
        f"a b c d e {' '.join(words)} a b c d e" for words in (filler[:39], filler)
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(
            QualityRules().keep(create_documents_df(spark, texts))
        )
    ] == [1, 3]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset():
        features = dict(zip("xyzn", rng.random((4, 4_000))))
        return features, (features["x"] > 0.7) & (features["y"] <= 0.4) | (
            features["z"] > 0.9
        )

    features, target = generate_dataset()
    rules = SequentialCovering(min_support=10).learn(
        features, target ^ (rng.random(4_000) < 0.02), seed=0
    )
    test_features, test_target = generate_dataset()
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_target
    ).mean() > 0.98
    assert {frozenset(c.feature for c in rule.conditions) for rule in rules[:2]} == {
        frozenset("xy"),
        frozenset("z"),
    }


def test_learned_rules_reject_unseen_corrupted_text_and_keep_clean_text(spark):
    rng = random.Random(2)
    # The last two transforms deliberately corrupt the synthetic prose.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = [
        transforms[i % 4](generate_prose(rng, rng.randint(20, 90))) for i in range(400)
    ]
    documents = create_documents_df(spark, texts)
    model = QualityRules().fit(
        documents, table(spark, LABELS, [(i, int(i % 4 < 2)) for i in range(200)])
    )
    assert len(model.rules) == 2
    assert [row[0] for row in collect_sorted_rows(model.keep(documents))] == [
        i for i in range(400) if i % 4 < 2
    ]


def test_reports_first_matching_rule(spark):
    rules = Rule((Condition("digit_share", True, 0.5),)), Rule(
        (Condition("n_words", False, 2.0),)
    )
    result = QualityRules(rules, min_words=0).judge(
        create_documents_df(spark, ["1 2", "a b", "a b c"])
    )
    assert collect_sorted_rows(result.select("doc_id", "rule", "kept")) == [
        (0, "digit_share > 0.5", False),
        (1, "n_words <= 2.0", False),
        (2, None, True),
    ]


def test_handles_edge_case_rows_column_collisions_and_missing_labels(spark):
    text = generate_prose(random.Random(3), 20)
    rows = [(None, text), (1, text), (1, text), (2, None)]
    colliding_columns = [
        f"'mine' AS {name}"
        for name in ("words", "body", "lines", "start", "kept", "n_words", "label")
    ]
    documents = table(spark, DOCUMENTS, rows).selectExpr("*", *colliding_columns)
    untrained = QualityRules().fit(
        documents, table(spark, LABELS, [(1, None), (None, 0), (2, 0)])
    )
    assert untrained.rules == ()
    assert (
        collect_sorted_rows(untrained.keep(documents))
        == collect_sorted_rows(documents)[:3]
    )
    assert collect_sorted_rows(
        untrained.judge(documents).select("n_words", "kept", "words")
    )[0] == (0, False, "mine")
    empty_df = create_documents_df(spark, [])
    assert (
        QualityRules().fit(empty_df, table(spark, LABELS, [])).judge(empty_df).collect()
        == []
    )


def test_filter_tokenizes_once_without_python_udf_or_shuffle(spark, data_dir):
    plan = get_query_plan(
        QualityRules().keep(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python", plan
    )
