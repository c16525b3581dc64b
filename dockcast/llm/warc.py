"""Write WARC archives, normalise whole-file gzip streams, and read records through an offset index.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially. Normalisation
does this once: it decompresses the stream, rewrites each record as a separate gzip member, and stores the member
offsets in a sidecar index. This enables random access to records and parallel reads of a single archive.

Files are renamed into place only when complete and retried tasks overwrite their own output, so executor loss is safe.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.llm import files, warc_format
from dockcast.llm.frames import deduplicate_by_id
from dockcast.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    format_record,
    parse_header_fields,
    sha1_base32,
)
from dockcast.llm.words import SLICE_BYTES
from dockcast.session import materialize, materialize_measured, shuffle_partitions

INDEX_SUFFIX = ".index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, target_uri string"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string"
)
# Archives are split into ranges of this many compressed bytes, which different tasks can read.
_READ_RANGE_BYTES = 4 * 2**20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    collection: str = "pages",
    captured_at: datetime | None = None,
    level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new or empty folder, as one gzip stream per partition; return each ``path``.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response record and the rest become revisits referencing it.
    Record ids are ``<urn:dockcast:COLLECTION:ID>``. Null or empty URLs are written as ``about:blank``, and whitespace
    and control characters in URLs are percent-encoded. Rows with a null id are dropped; for duplicate ids, the row
    that sorts last by HTML and URL is kept. Other columns are ignored, and empty input produces no archives.
    """
    folder = files.resolve_uri(pages_df.sparkSession, folder)
    files.create_output_folder(folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages_df.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.make_valid_utf8(url_col).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    payloads_df = deduplicate_by_id(payloads_df, "page_id", "payload", "url")
    revisits_df = _find_revisits(
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_struct_array())
        if (first_page := next(pages, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        with files.create(path) as stream:
            for page in chain([first_page], pages):
                stream.write(
                    compressor.compress(
                        _format_page_record(page.as_py(), quote(collection), date)
                    )
                )
            stream.write(compressor.flush())
        yield pa.record_batch({"path": [path]})

    return materialize(
        payloads_df.join(revisits_df, "page_id", "left").mapInArrow(
            write_partition, "path string"
        )
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by :func:`write_archives`; return null for other ids."""
    return F.regexp_extract(record_id, r"^<urn:dockcast:.*:(-?\d+)>$", 1).try_cast(
        "long"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(folder)
        .selectExpr("_metadata.file_path AS path")
    )


def normalise_archives(
    archives_df: DataFrame, folder: str, *, level: int = 4, salvage: bool = False
) -> DataFrame:
    """Rewrite each archive in ``path`` to a new or empty folder, with one gzip member per record and a sidecar index.

    Inputs may be single-member gzip, multi-member gzip with arbitrary boundaries, or uncompressed. Headers and
    content blocks are preserved byte for byte, and only one compressed record is held in memory at a time. Null and
    duplicate paths are ignored. A corrupt archive raises an error unless ``salvage`` is set, in which case the records
    before the corruption are kept. Returns ``source, path, n_records, damage``.
    """
    folder = files.resolve_uri(archives_df.sparkSession, folder)
    files.create_output_folder(folder)
    sources_df, metrics = materialize_measured(
        archives_df.select("path").dropna().distinct()
    )
    schema = StructType.fromDDL(
        "source string, path string, n_records long, damage string"
    )
    arrow_schema = to_arrow_schema(schema)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_archive(source, folder, level, salvage)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return materialize(
        sources_df.repartition(max(1, metrics["rows"])).mapInArrow(
            normalise_partition, schema
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes: ``file, offset, length, record_type, record_id, target_uri``."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read records from a normalised folder, fetching only the gzip members whose index entry matches ``where``.

    The columns are ``record_id, record_type, target_uri, date, refers_to, payload, payload_bytes, payload_digest``.
    The payload is the stored content block without its HTTP header, if any. Its size and base32 SHA-1 are computed
    from those bytes. Revisit records have no payload and report the size and digest of the referenced payload.
    """
    uri = files.resolve_uri(spark, folder)
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for batch in batches
            for _, chunks in files.read_ranges(uri, batch)
            for member in chunks
        )
        records, buffered_bytes = [], 0
        for member in members:
            record = zlib.decompress(member, _GZIP_WINDOW)
            records.append(_parse_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    index_df = (
        read_index(spark, folder).filter(where).select("file", "offset", "length")
    )
    partitioned_df = index_df.repartition(
        shuffle_partitions(spark), "file", F.expr(f"offset div {_READ_RANGE_BYTES}")
    )
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )


def _find_revisits(payloads_df: DataFrame) -> DataFrame:
    """Find pages whose payload duplicates that of a page with a larger id.

    Only digests are shuffled, and both sides of the join are materialized so Spark can split skewed partitions.
    """
    digests_df = materialize(
        payloads_df.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    responses_df = digests_df.groupBy("digest").agg(
        F.expr("max(page_id) AS refers_to"), F.expr("count(*) AS n")
    )
    duplicates_df = digests_df.join(materialize(responses_df.filter("n > 1")), "digest")
    return materialize(
        duplicates_df.filter("page_id != refers_to").select("page_id", "refers_to")
    )


def _format_page_record(page: dict[str, Any], collection: str, date: str) -> bytes:
    payload = page["payload"]
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:dockcast:{collection}:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is None:
        return format_record(fields, header + payload)
    revisit = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:dockcast:{collection}:{page['refers_to']}>",
    }
    return format_record(fields | revisit, header)


def _normalise_archive(
    source: str, folder: str, level: int, salvage: bool
) -> dict[str, Any]:
    # Append a hash of the full source path to avoid name collisions between archives from different folders.
    stem = re.sub(
        r"[^\w.-]", "-", posixpath.basename(source).split(".warc")[0], flags=re.ASCII
    ).lstrip("._")
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    offset, n_records, error_message = 0, 0, None
    with (
        files.open_file(source) as raw,
        files.create(f"{folder}/{filename}{INDEX_SUFFIX}") as index,
        files.create(f"{folder}/{filename}") as archive,
    ):
        try:
            for fields, header, block in warc_format.read_records(
                _open_decompressed(raw)
            ):
                compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
                member = b"".join(
                    [
                        *map(compressor.compress, chain([header], block, [RECORD_END])),
                        compressor.flush(),
                    ]
                )
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": len(member),
                    **_extract_record_metadata(fields),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                offset += archive.write(member)
                n_records += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = f"after {n_records} records: {error}"
            if not salvage:
                raise CorruptArchiveError(
                    f"{source} is damaged {error_message}"
                ) from error
    return {
        "source": source,
        "path": f"{folder}/{filename}",
        "n_records": n_records,
        "damage": error_message,
    }


def _open_decompressed(raw: pa.NativeFile) -> BinaryIO:
    buffered = io.BufferedReader(raw, 2**20)
    return (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if buffered.peek(2).startswith(b"\x1f\x8b")
        else buffered
    )


def _extract_record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
    }


def _parse_record(record: bytes) -> dict[str, Any]:
    stream = io.BytesIO(record[: -len(RECORD_END)])
    fields = parse_header_fields(warc_format.read_header(stream))
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields = (
        parse_header_fields(warc_format.read_header(stream)) if is_http else {}
    )
    if fields.get("warc-type") == "revisit":
        length = http_fields.get("content-length", "")
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        payload_info = (
            None,
            int(length) if length.isdecimal() else None,
            digest if algorithm == "sha1" else None,
        )
    else:
        payload = stream.read()
        payload_info = payload, len(payload), sha1_base32(payload)
    return {
        **_extract_record_metadata(fields),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        **dict(zip(("payload", "payload_bytes", "payload_digest"), payload_info)),
    }
