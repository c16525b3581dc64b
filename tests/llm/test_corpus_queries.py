"""Test the built-in corpus queries and pipeline on the input tables against Python and SQL references."""

import re
import zlib
from collections import Counter
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dockcast.llm import queries
from dockcast.portable_sql import load_statement
from dockcast.session import materialize
from dockcast.sources.files import exists
from tests.helpers import assert_same_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, table, split_words
from tests.llm.test_jaccard import brute_force
from tests.llm.test_mixing import assert_near_targets
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality_rules import COUNTS, reference_counts
from tests.llm.test_warc import compute_digest

TABLES = ("documents", "labels", "pages", "embeddings")
NATIVE_QUERIES = (
    queries.url_verdicts,
    queries.document_licences,
    queries.source_mix,
    queries.quality_verdicts,
)
QUERIES_WITH_SQL = (queries.near_duplicate_components, queries.top_inner_products)
OTHER_QUERIES = (
    queries.quality_scores,
    queries.archived_pages,
    queries.packed_pieces,
    queries.stored_token_ids,
)


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.fixture(scope="module")
def held_out(data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality").items()
    return {
        doc_id: label
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 3 == 1 and label is not None
    }


@pytest.fixture(scope="module")
def no_rows_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("no-rows")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, data_dir),
            pa.table(connection.sql(load_statement(query.__name__))),
        )


@pytest.mark.parametrize(
    "query", [*NATIVE_QUERIES, *QUERIES_WITH_SQL, *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_quality_scores_meet_held_out_accuracy(spark, data_dir, texts, held_out):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert rows.keys() == texts.keys() and all(
        row.predicted == (row.score >= 0.5) for row in rows.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert (
        np.mean([rows[doc_id].predicted == label for doc_id, label in held_out.items()])
        >= 0.95
    )


def test_quality_verdicts_match_reference_counts_and_meet_held_out_accuracy(
    spark, data_dir, texts, held_out
):
    result = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))
    rows = collect_sorted_rows(result.select("doc_id", *COUNTS, "kept"))
    assert [row[:-1] for row in rows] == [
        (doc_id, *reference_counts(text)) for doc_id, text in texts.items()
    ]
    assert not any(failed and kept for *_, failed, kept in rows)
    assert (
        np.mean(
            [
                kept == held_out[doc_id]
                for doc_id, *_, failed, kept in rows
                if doc_id in held_out and not failed
            ]
        )
        >= 0.95
    )


def test_all_pages_round_trip_through_archives(spark, data_dir):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in read_column_by_id(data_dir, "pages", "html").items()
    }
    last_ids = {payload: page_id for page_id, payload in payloads.items()}
    records = {
        page_id: (
            ("response", None)
            if last_ids[data] == page_id
            else ("revisit", last_ids[data])
        )
        for page_id, data in payloads.items()
    }
    expected = [
        (page_id, len(payload), compute_digest(payload), *records[page_id])
        for page_id, payload in payloads.items()
    ]
    assert collect_sorted_rows(queries.archived_pages(spark, data_dir)) == expected


def test_all_urls_are_classified_and_models_mostly_agree_with_rules(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == list(
        read_column_by_id(data_dir, "pages", "url")
    )
    agreements = [
        (row.rule, row.verdict == ("block" if row.block_probability > 0.5 else "allow"))
        for row in rows
    ]
    assert all(agrees for rule, agrees in agreements if rule is None)
    assert np.mean([agrees for rule, agrees in agreements if rule]) >= 0.85


def test_detects_exactly_the_documents_with_licence_notices(spark, data_dir, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("icensed under|eleased under|rights reserved", text or "")
    }
    rows = queries.document_licences(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.licence} == expected_ids
    )


def test_source_mix_meets_target_sizes(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    ]
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    assert_near_targets(rows, dict(zip(sources, cycle([3, 1, 2]))), 1.5, 2)


def test_packed_pieces_match_tokenizer_with_near_minimal_sequence_count(
    spark, data_dir, texts, plain_ids
):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == [
        (
            doc_id,
            start // 2048,
            start,
            len(token_ids[start : start + 2048]),
            checksum(token_ids[start : start + 2048]),
        )
        for doc_id, token_ids in zip(texts, plain_ids(texts.values(), end_id=0))
        for start in range(0, len(token_ids), 2048)
    ]
    assert (
        assert_gapless(rows, 2048) <= 1 + 1.005 * sum(row.length for row in rows) / 2048
    )


def test_stored_token_ids_match_tokenizer(spark, data_dir, texts, plain_ids):
    token_ids = plain_ids(texts.values())
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, data_dir)) == list(
        expected
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, data_dir, texts, held_out, plain_ids
):
    docs, stage_counts = queries.read_table(spark, data_dir, "documents"), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_counts.append(
            Counter(
                row.doc_id for row in docs.collect() if getattr(row, "piece", 0) == 0
            )
        )
    classified, rule_filtered, deduplicated, mixed, packed = stage_counts

    assert (
        np.mean([(doc_id in classified) == label for doc_id, label in held_out.items()])
        >= 0.95
    )
    passing_ids = {
        doc_id for doc_id in classified if not reference_counts(texts[doc_id])[-1]
    }
    assert rule_filtered.keys() <= passing_ids and len(rule_filtered) >= 0.98 * len(
        passing_ids
    )
    doc_ids = sorted(rule_filtered)
    assert deduplicated == Counter(
        {
            doc_ids[row[2]]
            for row in brute_force([texts[doc_id] for doc_id in doc_ids], 5, 0.8)
        }
    )
    word_totals = [
        sum(
            len(split_words(texts[doc_id])) * copies
            for doc_id, copies in counts.items()
        )
        for counts in (deduplicated, mixed)
    ]
    assert mixed.keys() <= deduplicated.keys() and max(mixed.values()) == 2
    assert word_totals[1] / word_totals[0] == pytest.approx(1.5, abs=0.03)
    pieces = docs.collect()
    tokens = dict(zip(mixed, plain_ids(texts[doc_id] for doc_id in mixed)))
    assert packed == mixed and assert_gapless(pieces, 2048)
    for row in pieces:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == [*tokens[row.doc_id][:-1], 0][row.start :][:2048]
        )


def test_pipeline_deletes_intermediate_output_once_next_stage_is_materialized(
    spark, data_dir, texts, monkeypatch
):
    input_files, exists_by_stage = [], []

    def stage(spark, docs, _):
        input_files.append(docs.inputFiles()[0])
        exists_by_stage.append([exists(spark, file) for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stage)] * 4)
    assert corpus_pipeline.run(spark, data_dir).count() == len(texts)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [exists(spark, file) for file in input_files] == [True, False, False, False]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, data_dir, texts, held_out, name, stage
):
    clean_text = next(
        texts[doc_id]
        for doc_id, label in held_out.items()
        if label and not reference_counts(texts[doc_id])[-1]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", "a"),
        (20, clean_text, "a"),
        (20, clean_text, "a"),
        (21, "long " * 200_000),
    ]
    extra_cols = [
        f"'mine' AS {column}"
        for column in ("score", "kept", "size", "id", "label", "length")
    ]
    docs = table(spark, DOCUMENTS, rows).selectExpr("*", *extra_cols)
    result = stage(spark, docs, data_dir)
    assert name == "best_fit_packing" or result.dtypes == docs.dtypes
    assert 20 in {row.doc_id for row in result.collect()}
