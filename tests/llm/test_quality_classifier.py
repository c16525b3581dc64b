import random

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm import attention
from dockcast.llm.passages import encode_passages
from dockcast.llm.quality_classifier import QualityClassifier
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
)


def generate_corrupted_prose(rng, n_passages, corrupt_index):
    """Generate synthetic prose in 64-word passages, corrupting the one at `corrupt_index`."""
    passages = [generate_prose(rng, 64) for _ in range(n_passages)]
    passages[corrupt_index] = passages[corrupt_index].upper().replace(" ", "$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_prose(rng, 64 * 8)
            if i % 2
            else generate_corrupted_prose(rng, 8, rng.randrange(8))
        )
        for i in range(200)
    ]
    return QualityClassifier.fit(
        create_documents_df(spark, texts),
        table(spark, LABELS, [(i, i % 2) for i in range(200)]),
    )


def test_attention_locates_corrupted_passage_in_longer_unseen_texts(spark, classifier):
    rng = random.Random(2)
    texts = [generate_corrupted_prose(rng, 30, i) for i in range(30)] + [
        generate_prose(rng, 64 * 30) for _ in range(30)
    ]
    scored = (
        classifier.score(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.score >= 0.5 for row in scored] == [False] * 30 + [True] * 30
    assert [(row.n_passages, row.key_passage) for row in scored[:30]] == [
        (30, i) for i in range(30)
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.fit(
        [],
        np.empty(0),
        5,
        attention.TrainingConfig(embedding_size=4, attention_size=3),
        seed=0,
    )
    weights = {name: rng.normal(size=values.shape) for name, values in weights.items()}
    instances = rng.normal(size=(8, 5))
    sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = attention.forward(
            weights | {name: weights[name] + delta}, instances, sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, sizes, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passage_encoding_is_independent_of_batching():
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(random.Random(3), 500),
            "a a a a a a a a",
            "a a a a a a a a",
        ]
    )
    batch_features, sizes = encode_passages(texts, 64)
    assert sizes.tolist() == [1] * len(EDGE_CASE_TEXTS) + [8, 1, 1]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [encode_passages(texts[i : i + 1], 64)[0] for i in range(len(texts))]
        ),
    )


def test_scores_all_edge_case_and_duplicate_rows(spark, classifier, small_batches):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, "word " * 640_000),
    ]
    documents = table(spark, DOCUMENTS, rows).selectExpr(
        "*", "'mine' AS score", "'mine' AS label"
    )
    scored = classifier.score(documents).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in scored
    )
    assert max(row.n_passages for row in scored) == 10_000
    assert collect_sorted_rows(
        classifier.keep(documents, min_score=0)
    ) == collect_sorted_rows(documents)
    assert classifier.score(create_documents_df(spark, [])).collect() == []


def test_scores_are_neutral_without_valid_labels(spark):
    documents = create_documents_df(spark, ["a", "b"])
    untrained = QualityClassifier.fit(
        documents, table(spark, LABELS, [(0, None), (1, 7), (None, 0), (9, 0)])
    )
    assert collect_sorted_rows(untrained.score(documents).select("score")) == [
        (0.5,),
        (0.5,),
    ]


def test_fit_is_independent_of_partitioning(spark):
    documents = create_documents_df(
        spark, [generate_prose(random.Random(i), 20) for i in range(40)]
    )
    labels = table(spark, LABELS, [(i, i % 2) for i in range(40)] * 2)
    fit_options = {"max_documents": 25, "training": attention.TrainingConfig(steps=5)}
    first, second = (
        QualityClassifier.fit(documents.repartition(n), labels, **fit_options).weights
        for n in (1, 5)
    )
    assert all(np.array_equal(first[name], second[name]) for name in first)


def test_filter_evaluates_udf_once_without_shuffle(spark, data_dir, classifier):
    plan = get_query_plan(
        classifier.keep(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
