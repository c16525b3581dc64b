"""Tests for WARC I/O. Pages and external archives are synthetic; some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from dockcast.llm import warc
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
PATHS = pa.schema({"path": pa.string()})


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_members(file):
    data, members = file.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def build_external_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\ncontent-length:{len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def round_trip(spark, base_dir, pages, **options):
    warc.normalise_archives(
        warc.write_archives(pages, f"{base_dir}/whole", **options),
        f"{base_dir}/members",
    )
    id_columns = {
        "record_id": warc.extract_page_id("record_id"),
        "refers_to": warc.extract_page_id("refers_to"),
    }
    return warc.read_records(spark, f"{base_dir}/members").withColumns(id_columns)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip_deduplicates_payloads_as_revisits_of_max_page_id(
    spark, tmp_path, large_plans, min_revisit_bytes
):
    htmls = [
        None,
        "",
        "é𠮷",
        "é𠮷",
        "tiny",
        "tiny",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "x" * 5_000_000,
        *["<p>hot</p>"] * 30,
    ]
    rows = [(i - 3, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    pages = table(
        spark, PAGES, [*rows, *rows[:5], (None, "https://example.org/", "no id")]
    )
    pages = pages.selectExpr("*", "1 AS refers_to", "2 AS payload").repartition(3)
    records = round_trip(
        spark, tmp_path.as_uri(), pages, min_revisit_bytes=min_revisit_bytes
    )

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_revisit_bytes
    }
    expected = [
        (page_id, len(payload), compute_digest(payload))
        + (
            ("response", None, payload)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload], None)
        )
        for page_id, payload in payloads.items()
    ]
    columns = (
        "record_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(records.select(*columns)) == expected
    assert {len(read_members(file)) for file in tmp_path.glob("whole/*")} == {1}
    assert sum(
        len(read_members(file)) for file in tmp_path.glob("members/*.gz")
    ) == len(rows)


def test_sanitises_urls_to_prevent_header_injection(spark, tmp_path):
    pages = table(
        spark, PAGES, [(1, None, "a"), (2, "http://é.example/a b\r\nWARC-Type: x", "b")]
    )
    assert collect_sorted_rows(
        round_trip(spark, tmp_path / "é b", pages).select("target_uri", "record_type")
    ) == [
        ("about:blank", "response"),
        ("http://é.example/a%20b%0D%0AWARC-Type:%20x", "response"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, table(spark, PAGES, [])).collect() == []


def test_normalise_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        random.Random(1).randbytes(3_000_000),
        b"last",
    ]
    records = [
        build_external_record(record_id, block)
        for record_id, block in enumerate(blocks)
    ]
    uncompressed = b"".join(records)
    input_files = {
        "one stream/a.warc.gz": gzip.compress(uncompressed),
        "cut/a.warc.gz": gzip.compress(uncompressed[:90])
        + gzip.compress(uncompressed[90:]),
        "plain/a.warc": uncompressed,
    }
    for name, data in input_files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_bytes(data)
    archives = warc.list_archives(spark, f"{tmp_path}/in")
    archives = archives.union(archives).union(table(spark, PATHS, [(None,)]))
    report = warc.normalise_archives(archives, f"{tmp_path}/out")

    assert collect_sorted_rows(report.select("n_records", "damage")) == [(4, None)] * 3
    assert [read_members(file) for file in tmp_path.glob("out/*.gz")] == [records] * 3
    for entry in warc.read_index(spark, f"{tmp_path}/out").collect():
        member = (tmp_path / "out" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        assert gzip.decompress(member) == records[int(entry.record_id[-2])]
    filtered_records = warc.read_records(
        spark, f"{tmp_path}/out", "record_id IN ('<urn:x:1>', '<urn:x:3>')"
    )
    assert (
        collect_sorted_rows(filtered_records.select("payload"))
        == [(blocks[1],)] * 3 + [(b"last",)] * 3
    )


@pytest.mark.parametrize("damage", ["cut stream", "cut record", "junk"])
def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path, damage):
    first = build_external_record(1, b"fine")
    second = build_external_record(2, random.Random(2).randbytes(500_000))
    corrupt_archives = {
        "cut stream": gzip.compress(first + second)[:-1_000],
        "cut record": gzip.compress(first + second[:-1_000]),
        "junk": gzip.compress(first + b"<html>\r\n\r\n"),
    }
    (tmp_path / "a.warc.gz").write_bytes(corrupt_archives[damage])
    archives = table(spark, PATHS, [(f"{tmp_path}/a.warc.gz",)])
    with pytest.raises(PySparkException, match="damaged after 1 records"):
        warc.normalise_archives(archives, f"{tmp_path}/strict")
    assert not list(tmp_path.glob("strict/[!.]*"))
    report = warc.normalise_archives(
        archives, f"{tmp_path}/salvaged", salvage=True
    ).first()
    assert report.n_records == 1 and report.damage
    assert collect_sorted_rows(
        warc.read_records(spark, f"{tmp_path}/salvaged").select("payload")
    ) == [(b"fine",)]
