import random
import unicodedata

import pytest

from dockcast.search.queries import warehouse_mentions
from tests.helpers import collect_sorted_rows, run_sql, write_tables


def count_mentions(name, text):
    match_starts, start = [], text.find(name)
    while start >= 0:
        match_starts.append(start)
        start = text.find(name, start + 1)
    boundary_chars = (
        text[:start][-1:] + text[start + len(name) :][:1] for start in match_starts
    )
    return sum(
        all(unicodedata.category(char)[0] not in "LN" for char in pair)
        for pair in boundary_chars
    )


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write inputs whose warehouse names overlap, contain each other, and start or end with arbitrary characters."""
    rng = random.Random(1)
    alphabet = ["a", "a", "1", " ", " ", ",", "\n", "é", "́", "𠮷", "😀"]
    names = {"".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(150)}
    texts = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(100)),
        "a " * 30_000,
    ]
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        warehouses=[(name,) for name in sorted(names | {"a a", "a"})],
        kb_documents=[
            (str(i), i, rng.choice(["a", None]), None, text)
            for i, text in enumerate(texts)
        ],
    )


def test_mention_requires_word_boundary_on_both_sides(spark, tmp_path):
    text = "Yard 1, East; Yard 12; Courtyard 1; (Yard 1)"
    names = [("Yard 1",), ("Yard 1, East",), ("yard 1",), ("",)]
    input_dir = write_tables(
        tmp_path, warehouses=names, kb_documents=[("a", 3, "Yard 1", "memo", text)]
    )
    assert collect_sorted_rows(warehouse_mentions(spark, input_dir)) == [
        ("a", "Yard 1", 3, "memo", 2, True),
        ("a", "Yard 1, East", 3, "memo", 1, False),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "tangled_dir"])
def test_mentions_match_brute_force_search(spark, request, large_plans, folder):
    folder = request.getfixturevalue(folder)
    names = run_sql(folder, "FROM warehouses WHERE warehouse != ''")[
        "warehouse"
    ].to_pylist()
    expected = [
        (doc_id, name, week, doc_type, count, name == warehouse)
        for doc_id, week, warehouse, doc_type, text in collect_sorted_rows(
            run_sql(folder, "FROM kb_documents")
        )
        for name in sorted(names)
        if (count := count_mentions(name, text or ""))
    ]
    assert collect_sorted_rows(warehouse_mentions(spark, folder)) == expected != []
