"""Small input tables covering edge cases and hot keys. All data is synthetic, including the malformed text."""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import write_tables

INT_MAX = 2**31 - 1
NAN, INF = float("nan"), float("inf")
HUB = "Hub"
NAMES = [
    HUB,
    "hub",
    " Hub",
    "",
    "None",
    "Zed",
    "dock",
    'Ärger, "Ost"',
    "𠮷野",
    "Ａ",
    "{week} %s $1",
    "a|1",
]
START = datetime(2026, 10, 25)
WORDS = "dock gate week capacity Überlauf pallets 30 x_y ½ é exceed Which ,, — 倉庫 😀".split()


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    documents = _generate_documents(rng)
    return write_tables(
        output_dir,
        warehouses=zip(
            NAMES[:-1] + ["Idle"],
            ["large", "Large", None, "medium", " small", "small"] * 2,
        ),
        capacities=zip(
            NAMES, [1000, 1000, 0, 1000, None, -5, 1, 800, 1000, INT_MAX, 1200]
        ),
        forecasts=_generate_revisions(rng),
        scenario_rules=_generate_rules(rng),
        forecast_uploads=[
            (i, f"sheet{i % 2}.csv", line) for i, line in enumerate(_LINES)
        ],
        document_imports=enumerate(_PAYLOADS),
        kb_documents=documents,
        kb_changes=_generate_changes(rng, documents),
        kb_vectors=[(f"d{i}", _generate_vector(rng)) for i in range(3, 64)],
        questions=[(query_id, *_generate_request(rng)) for query_id in range(50)],
        search_log=_generate_searches(rng, documents),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_revisions(rng):
    weeks = [*range(-3, 3), *range(36, 54), None, -INT_MAX - 1, INT_MAX - 1, INT_MAX]
    units = [
        0,
        125,
        375,
        699,
        700,
        840,
        900,
        901,
        1000,
        1001,
        1100,
        1101,
        1500,
        INT_MAX,
        -1,
        None,
    ]
    keys = [
        (name, week)
        for name in [*NAMES, None]
        for week in weeks
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    keys += [(HUB, 51)] * 200
    rng.shuffle(keys)
    rows = [
        (i, *key, rng.choice(units), START + timedelta(rng.randrange(16)))
        for i, key in enumerate(keys)
    ]
    return _with_duplicates(rng, rows)


def _generate_rules(rng):
    factors = [0.6, 1.1, 1.4, 1.5, 1.0, 0.0, -0.0, -0.2, 1e308, NAN, INF, None]
    offsets = [0, 0, -1, -2, -9, 1, None, INT_MAX, INT_MAX - 52]
    rules = [
        (rng.choice([*NAMES, None]), rng.choice(offsets), rng.choice(factors))
        for _ in range(90)
    ]
    rules += [(HUB, -1, rng.choice([0.9, 1.1])) for _ in range(45)]
    rng.shuffle(rules)
    return [
        (-i, rng.choice(["sale", "strike", "", None]), *rule)
        for i, rule in enumerate(rules)
    ]


def _generate_text(rng):
    return rng.choice(
        [None, "", "?!", "dock gate", "a\n\n---\n\nb\r\n\t"]
        + [" ".join(rng.choices(WORDS, k=9))] * 7
    )


def _metadata(rng):
    return (
        rng.choice([30, 30, 51, 52, 0, None]),
        rng.choice([*NAMES[:5], HUB, HUB, None]),
        rng.choice(["warehouse", "warehouse", "network_summary", "Warehouse", None]),
    )


def _generate_documents(rng):
    return [(f"d{i}", *_metadata(rng), _generate_text(rng)) for i in range(60)] + [
        ("", 30, "", "", "dock " * 5000)
    ]


def _generate_changes(rng, documents):
    rows = []
    for version in range(-3, 120):
        document = (
            documents[0]
            if version % 2
            else rng.choice(documents[:30] + [("new1",), ("new2",), ("new3",)] * 3)
        )
        fields = rng.choice(
            [document[1:] or (None,) * 4, (*_metadata(rng), _generate_text(rng))]
        )
        change_type = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        rows.append(
            (
                document[0],
                *fields,
                change_type,
                version * 10**12,
                START + timedelta(hours=rng.randrange(60)),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_vector(rng):
    vector = [rng.gauss(0, 1) for _ in range(64)]
    repeated = [[1.0] * 64, [3.0] * 64, [-1e-30] * 64, [1e30] + [0.0] * 63]
    invalid = [
        None,
        [],
        [0.0, -0.0] * 32,
        vector[:63],
        *(vector[1:] + [value] for value in (NAN, INF, -INF, None)),
    ]
    return rng.choice([vector] * 18 + repeated * 2 + invalid)


def _generate_request(rng):
    filters = dict(
        zip(
            ("week", "warehouse", "doc_type"),
            (rng.choice([value, None]) for value in _metadata(rng)),
        )
    )
    return (
        _generate_text(rng),
        rng.choice([None, 1, 3, 6, 50, INT_MAX, 0, -1]),
        rng.choice([None, filters]),
        _generate_vector(rng),
    )


def _generate_searches(rng, documents):
    edge_case_hits = [
        [],
        None,
        "hit",
        {"0": 1},
        [1, True, [], "30", {}, "0.5"],
        ["d0", None, HUB, 51.0, None, 1, "extra"],
    ]
    edge_case_hits += [
        ["d1", "😀" * 150, HUB, week, "memo", 1e-9]
        for week in (30.5, 3e10, -0.0, INT_MAX, INT_MAX + 1)
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        '{"error": "busy"}',
        '{"result": 1}',
        '{"result": null}',
        '{"result": []}',
    ]
    malformed += [
        '{"result": {}}',
        '{"result": {"data_array": "[]"}}',
        '{"result": {"data_array": [["d0", "cut',
    ]
    malformed += [
        '{"result": {"data_array": [["d0"]]}} more',
        "{'result': {}}",
        '{"result": "{}"}',
    ]
    rows = []
    for i in range(70):
        matched_docs = [documents[0], *rng.sample(documents, rng.randrange(4))]
        hits = [
            [doc_id, text, warehouse, week, doc_type, 0.5]
            for doc_id, week, warehouse, doc_type, text in matched_docs
        ]
        response = json.dumps(
            {
                "result": {
                    "row_count": 9,
                    "data_array": hits + rng.sample(edge_case_hits, i % 3),
                }
            }
        )
        asked_at = START + timedelta(
            hours=rng.randrange(60), microseconds=rng.choice([0, 1, 1_999_999])
        )
        rows.append(
            (
                i,
                asked_at,
                *_generate_request(rng),
                malformed[i - 1] if 0 < i <= len(malformed) else response,
            )
        )
    return _with_duplicates(rng, rows)


_LINES = [
    "week,warehouse,forecast",
    None,
    "",
    " ",
    ",,",
    "1,Hub,10",
    "1.00,Hub,11.9",
    ' -0 ,"Ärger, ""Ost""", 007 ',
    '"2","Hub","5"',
    '2,"",5',
    '2,"""",5',
    "2, ,5",
    '2,"Hub,5',
    '2,Hu"b,5',
    '2, "Hub",5',
    '2,"Hub"x,5',
    '2,"two\nlines",5',
    "3,Hub",
    "3,Hub,5,",
    "3;Hub;5",
    "3.5,Hub,5",
    "+3,Hub,5",
    "3.,Hub,5",
    "٣,Hub,5",
    "\t3,Hub,5",
    "2147483648,Hub,5",
    "-2147483648,Hub,5",
    "4,Hub,2147483647",
    "5,Hub,2147483647.0",
    "6,Hub,2147483647.5",
    "6,Hub,2147483648",
    "7,Hub,-0.0",
    "8,Hub,-0.5",
    "8,Hub,-1",
    "8,Hub,1e3",
    "8,Hub,.5",
    "8,Hub,5\n",
    '9,"' + 'a""' * 20_000 + '",1',
    *["10,Hub,1"] * 20,
]

_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id": "a"}]',
    "{}",
    "{}",
    ' {"id": "a", "week": 30, "warehouse": "Hub", "doc_type": "warehouse", "text": "first"}\n',
    '{"id": "a", "week": " -3.0 ", "text": "\\ud842\\udfb7 \\"second\\""}',
    '{"id": "", "week": 3e1, "extra": {"id": "b"}, "_mark": [1]}',
    '{"id": 5, "week": true, "warehouse": ["Hub"], "doc_type": {"a": 1}, "text": null}',
    '{"ID": "c", "week": "3e1"}',
    '{"week": 2147483648}',
    '{"week": -2147483648.0}',
    '{"week": 30.5}',
    '{"id": "d"} trailing',
    '{"id": "d"}{"id": "e"}',
    '{"id": "d"}, {"id": "e"}',
    '{"id": "d"}]}',
    '{"id": "d", "text": "cut',
    "{'id': 'd'}",
    *['{"id": "hot", "text": "again"}'] * 12,
]
