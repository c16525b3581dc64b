import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm import frames
from dockcast.llm.components import connected_components, find_component_roots
from dockcast.llm.count_tree import CountTree, count_vector, intersection_sizes
from dockcast.llm.jaccard import JaccardJoin, shingle_sets
from dockcast.session import Scratch
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    edited,
    create_documents_df,
    generate_prose,
    table,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_similar_pairs(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force(texts, width, threshold):
    edges = [(a, b) for a, b, _ in brute_force_similar_pairs(texts, width, threshold)]
    roots = reference_connected_components(len(texts), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(texts))
    return [
        (doc_id, len(shingles(text, width)), roots[doc_id], degrees[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate borderline near-duplicates, an edit chain, large exact and near-duplicate clusters, and boilerplate."""
    rng = random.Random(1)
    boilerplate = generate_prose(rng, 40)
    repeated_text = generate_prose(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ünï",
        "ünï",
        *[repeated_text] * 40,
    ]
    texts += [edited(rng, repeated_text, rng.randint(1, 3)) for _ in range(90)]
    for size in (2, 5, 9, 30, 60, 200, 3_000):
        original = generate_prose(rng, size)
        texts += [
            edited(rng, original, rng.randint(0, 1 + size // 40)) for _ in range(8)
        ]
    texts += [
        f"{generate_prose(rng, rng.choice([1, 3, 8, 50]))}\n{boilerplate}"
        for _ in range(60)
    ]
    texts.append(generate_prose(rng, 100))
    for _ in range(40):
        texts.append(edited(rng, texts[-1], 1))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (5, 0.8), (1, 0.3), (3, 1)])
def test_components_match_brute_force(spark, texts, width, threshold):
    components = JaccardJoin(width, threshold).components(
        create_documents_df(spark, texts)
    )
    assert collect_sorted_rows(components) == brute_force(texts, width, threshold)


def test_components_match_brute_force_with_small_pages_and_shuffle_joins(
    spark, texts, large_plans, small_batches, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    components = JaccardJoin(page_shingles=700, page_sets=7).components(
        create_documents_df(spark, texts)
    )
    assert collect_sorted_rows(components) == brute_force(texts, 5, 0.8)


def test_pairs_returns_each_similar_pair_of_distinct_sets_once(spark, texts):
    edges, members = JaccardJoin(page_sets=20).pairs(create_documents_df(spark, texts))
    sets = [shingles(text, 5) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert collect_sorted_rows(members) == list(enumerate(canonical_ids))
    assert collect_sorted_rows(edges) == [
        edge
        for edge in brute_force_similar_pairs(texts, 5, 0.8)
        if {*edge[:2]} <= {*canonical_ids}
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    changed_suffix_text = " ".join(
        f"{'w' if i < 200_000 else 'v'}{i}" for i in range(300_000)
    )
    texts = [
        "a b c d",
        "a b c d e",
        "p q r",
        "p q r s",
        long_text,
        f"{long_text} end",
        changed_suffix_text,
    ]
    components = JaccardJoin(width=1).components(create_documents_df(spark, texts))
    assert [row[2] for row in collect_sorted_rows(components)] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplicate_preserves_schema_and_keeps_one_row_per_component(spark):
    rows = [
        (3, "x y", "s"),
        (3, "x y", "s"),
        (7, "X  y"),
        (None, "z"),
        (8, None),
        (9, None),
        (5, "a"),
        (5, "b"),
    ]
    conflicting_cols = (
        "text AS size",
        "doc_id AS id",
        "map(1, 2) AS row",
        "0 AS component_id",
        "1 AS `a.b`",
    )
    documents = table(spark, DOCUMENTS, rows).selectExpr("*", *conflicting_cols)
    deduplicated = JaccardJoin().deduplicate(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated.select("doc_id", "size")) == [
        (3, "x y"),
        (5, "b"),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).collect() == []


def test_count_tree_candidates_match_overlap_bound_and_prune_most_pairs(texts):
    sets = [tokens for tokens in shingle_sets(pa.array(texts), 4) if len(tokens)]
    counts = np.array([count_vector(tokens) for tokens in sets])
    indices = np.arange(len(sets))
    left, right = CountTree(counts, indices).candidates(indices, Fraction(4, 5))
    bounds = np.minimum(counts[:, None], counts).sum(axis=2)
    sizes = counts.sum(axis=1)
    assert sorted(zip(left, right)) == sorted(
        zip(*np.nonzero(9 * bounds >= 4 * (sizes[:, None] + sizes)))
    )
    assert len(left) < len(sets) ** 2 / 4
    left, right = left[left < right], right[left < right]
    expected = [
        len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        for a, b in zip(left, right)
    ]
    assert intersection_sizes(pa.array(sets), left, right).tolist() == expected


def test_long_chains_and_star_graphs_resolve_to_minimum_node_id(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(400), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], node) for node in nodes[151:300]),
    ]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(50)]
    expected = reference_connected_components(400, edges)
    assert find_component_roots(400, *np.array(edges).T).tolist() == expected
    with Scratch(spark) as scratch:
        edges_df = table(spark, pa.schema({"a": pa.int64(), "b": pa.int64()}), edges)
        actual = collect_sorted_rows(connected_components(edges_df, scratch))
    assert actual == [(node, expected[node]) for node in np.unique(edges)]
