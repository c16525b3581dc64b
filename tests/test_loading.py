"""Tests for the tables and files written by the loaders and the export, beyond their returned reports."""

import pyarrow as pa
import pyarrow.parquet as pq

from dockcast.analytics.audits import FEED_QUARANTINE, audit_feed
from dockcast.operators.queries import current_forecasts
from dockcast.sources.catalog import KNOWLEDGE_BASE
from dockcast.sources.export import export_sorted
from dockcast.sources.imports import IMPORT_QUARANTINE, load_imports, parse_payloads
from dockcast.sources.search_log import decode_hits
from dockcast.sources.uploads import UPLOAD_QUARANTINE, UPLOADED_FORECASTS, load_uploads
from tests.helpers import create_df, collect_sorted_rows


def test_uploads_populate_typed_table_and_quarantine(spark, store):
    # Synthetic CSV lines; two are intentionally invalid.
    lines = [
        "week,warehouse,forecast",
        "1,A,5",
        '1,"A",6.9',
        '2,"B, East",7',
        "W2,A,5",
        '3,"A,5',
    ]
    uploads_df = create_df(
        spark,
        "forecast_uploads",
        [(i, "plan.csv", line) for i, line in enumerate(lines)],
    )
    for _ in range(2):
        load_uploads(store, uploads_df)
        assert collect_sorted_rows(store.table(UPLOADED_FORECASTS).read()) == [
            (1, "A", 6),
            (2, "B, East", 7),
        ]
        assert collect_sorted_rows(store.table(UPLOAD_QUARANTINE).read()) == [
            (4, "plan.csv", "W2,A,5", "bad_week"),
            (5, "plan.csv", '3,"A,5', "malformed"),
        ]


def test_imports_overwrite_knowledge_base(spark, store):
    kb_table = store.table(KNOWLEDGE_BASE)
    kb_table.replace(create_df(spark, "kb_documents", [("earlier",)]))
    # Synthetic payloads; the last is intentionally truncated.
    payloads = [
        '{"id": "a", "text": "old"}',
        '{"id": "a", "text": "new"}',
        '{"text": "x"}',
        '{"text": "x"}',
        '{"id',
    ]
    load_imports(store, create_df(spark, "document_imports", enumerate(payloads)))
    texts_by_id = dict(collect_sorted_rows(kb_table.read().select("id", "text")))
    assert texts_by_id.pop("a") == "new" and list(texts_by_id.values()) == ["x", "x"]
    assert collect_sorted_rows(store.table(IMPORT_QUARANTINE).read()) == [(4, '{"id')]


def test_only_standard_json_is_accepted(spark):
    # Synthetic payloads that lenient parsers handle inconsistently.
    payloads = [
        '{"week": 1, "week": 2}',
        '{"week": NaN}',
        '{"week": 01}',
        '{"week": 1,}',
        '{"text": "a\tb"}',
    ]
    parsed_df = parse_payloads(
        create_df(spark, "document_imports", enumerate(payloads))
    )
    assert collect_sorted_rows(
        parsed_df.filter("NOT rejected").select("import_id", "week")
    ) == [(0, 2)]


def test_type_mismatches_become_null_and_weeks_are_parsed_exactly(spark):
    # Synthetic payloads.
    payloads = [
        '{"id": "a", "text": {"x": 1, "x": 2}}',
        '{"id": 7, "text": ":1 \\"2\\" \\\\", "more": [1e999]}',
    ]
    parsed_df = parse_payloads(
        create_df(
            spark, "document_imports", enumerate([*payloads, "{1: 2}", '{"id": "\\1}'])
        )
    )
    assert collect_sorted_rows(
        parsed_df.select("import_id", "rejected", "given_id", "text")
    ) == [
        (0, False, "a", None),
        (1, False, None, ':1 "2" \\'),
        (2, True, None, None),
        (3, True, None, None),
    ]
    week_cases = {
        "3e1": 30,
        "300E-1": 30,
        "-0.5e+1": -5,
        "0e-400": 0,
        '" 4.0"': 4,
        "-2147483648": -(2**31),
    }
    week_cases |= dict.fromkeys(
        [
            "1e-400",
            "30.000000000000000000001",
            "1e400",
            "2147483648",
            '"3e1"',
            "true",
            "[3]",
        ]
    )
    parsed_df = parse_payloads(
        create_df(
            spark,
            "document_imports",
            enumerate(f'{{"week": {week}}}' for week in week_cases),
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df["import_id", "rejected", "week"])
    ] == [(False, n) for n in week_cases.values()]


def test_decode_hits_nulls_only_mistyped_fields_and_non_integer_weeks(spark):
    # Synthetic search response.
    week_cases = {
        "3e1": 30,
        "30.0": 30,
        "0e-400": 0,
        "1e-400": None,
        "30." + "0" * 60 + "1": None,
        '"30"': None,
    }
    hits = ", ".join(
        f'["7:", {{"x": 1, "x": 2}}, "[1]", {week}, "\\ud842\\udfb7", -25e-2]'
        for week in week_cases
    )
    log_df = create_df(
        spark,
        "search_log",
        [
            (
                1,
                None,
                None,
                None,
                None,
                None,
                f'{{"result": {{"data_array": [{hits}]}}}}',
            )
        ],
    )
    assert collect_sorted_rows(decode_hits(log_df).drop("request_id", "asked_at")) == [
        (rank, "7:", None, "[1]", week, "𠮷", -0.25)
        for rank, week in enumerate(week_cases.values(), 1)
    ]


def test_audit_quarantines_each_invalid_revision_once(spark, store):
    feed = [
        (1, "A", 1, 5),
        (2, "A", 1, 6),
        (3, None, 1, 5),
        (3, None, 1, 5),
        (4, "A", None, 5),
        (5, "A", 1, -1),
    ]
    feed += [(6, "B", 1, 5), (7, "B", 1, 8)]
    audit_feed(
        store,
        create_df(spark, "forecasts", feed),
        create_df(spark, "capacities", [("A", 0)]),
    )
    assert collect_sorted_rows(
        store.table(FEED_QUARANTINE).read().select("revision_id", "forecast", "outcome")
    ) == [
        (3, 5, "no_warehouse"),
        (4, 5, "no_week"),
        (5, -1, "bad_forecast"),
        (7, 8, "no_capacity"),
    ]


def test_export_is_globally_sorted_across_files(spark, data_dir, large_plans, tmp_path):
    export_sorted(current_forecasts(spark, data_dir), str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("part-*"))
    columns = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    sort_keys = list(zip(columns["warehouse"], columns["week"]))
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
    assert columns["ordinal"] == list(range(1, len(sort_keys) + 1))
