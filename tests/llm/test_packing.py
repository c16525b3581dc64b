import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    fix_dominant_sets,
    pack_histogram,
)
from dockcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    table,
)

PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()})


def brute_force_min_bins(lengths, capacity):
    @cache
    def search(index, loads):
        if index == len(lengths):
            return len(loads)
        candidates = [(*loads, lengths[index])]
        candidates += [
            (*loads[:i], load + lengths[index], *loads[i + 1 :])
            for i, load in enumerate(loads)
        ]
        return min(
            search(index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def count_planned_items(plan):
    return sum(
        (
            Counter({length: bins.number * n})
            for bins in plan
            for length, n in bins.content
        ),
        Counter(),
    )


def load_of(bins):
    return sum(length * count for length, count in bins.content)


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=10))
@settings(max_examples=1_500, deadline=None, database=None)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining = fix_dominant_sets(Counter(lengths), 30)
    assert count_planned_items(fixed) + Counter(remaining) == Counter(lengths) and all(
        load_of(bins) <= 30 for bins in fixed
    )
    n_fixed = sum(bins.number for bins in fixed)
    assert n_fixed + brute_force_min_bins(
        list(Counter(remaining).elements()), 30
    ) == brute_force_min_bins(lengths, 30)


def test_fixes_dominant_singles_pairs_and_triples():
    fixed, remaining = fix_dominant_sets(
        {99: 2, 70: 3, 30: 3, 50: 1, 26: 1, 22: 1}, 100
    )
    assert fixed == [
        BinGroup(2, ((99, 1),)),
        BinGroup(3, ((70, 1), (30, 1))),
        BinGroup(1, ((50, 1), (26, 1), (22, 1))),
    ]
    assert remaining == {}
    assert fix_dominant_sets({50: 1, 7: 20}, 100) == ([], {7: 20, 50: 1})


@given(st.lists(st.integers(1, 40) | st.integers(1, 6), max_size=120))
@settings(deadline=None, database=None)
def test_grouped_best_fit_matches_per_item_reference(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 40), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    plan = best_fit_decreasing(Counter(lengths), 40)
    assert sorted(load_of(bins) for bins in plan for _ in range(bins.number)) == sorted(
        loads
    )


def test_packing_plan_stays_small_for_a_trillion_items():
    rng = random.Random(1)
    counts = {
        length: rng.randrange(10**11) // (length + 100) for length in range(1, 2049)
    }
    plan = pack_histogram(counts, 2048)
    assert (
        sum(len(bins.content) for bins in plan) < 20_000
        and max(map(load_of, plan)) <= 2048
    )
    total_tokens = sum(length * count for length, count in counts.items())
    assert sum(bins.number * load_of(bins) for bins in plan) == total_tokens
    assert sum(bins.number for bins in plan) < 1.001 * total_tokens / 2048


def test_packed_sequences_preserve_all_token_ids(
    spark, encoder, plain_ids, large_plans, small_batches
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randrange(40)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(500, "the same row")] * 100]
    documents = (
        table(spark, DOCUMENTS, rows)
        .selectExpr("*", "'mine' AS ids", "'mine' AS length")
        .repartition(3)
    )
    packed = pack(tokenize_and_chunk(documents, encoder, 64), 64)
    chunks = packed.collect()
    assert (
        assert_gapless(chunks, 64)
        <= 1 + sum(chunk.length for chunk in chunks) // 64 + 2
    )

    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, *_ in assemble_sequences(packed).collect()
    }
    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ]
    assert Counter(actual) == Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for (doc_id, _), ids in zip(rows, plain_ids(text for _, text in rows))
        for start in range(0, len(ids), 64)
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, rng.choice([10, 10, rng.randint(1, 10)])) for doc_id in range(300)
    ] * 2
    chunks = table(spark, PIECES, [*rows, (900, 0, None), (901, 0, 0)])
    chunks = chunks.selectExpr(
        "*", "'mine' AS row", "'mine' AS rank", "'old' AS offset"
    )
    first, second = (
        collect_sorted_rows(pack(chunks.repartition(n), 10)) for n in (1, 5)
    )
    assert first == second and [row[:5] for row in first] == sorted(
        (*row, "mine", "mine") for row in rows
    )


def test_pack_accepts_empty_input_and_rejects_oversized_chunks(spark, encoder):
    assert (
        pack(
            tokenize_and_chunk(create_documents_df(spark, []), encoder, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack(table(spark, PIECES, [(1, 0, 9)]), 8)
