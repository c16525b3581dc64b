"""On-disk storage for token ids, with each document compressed independently using a shared Zstandard dictionary.

Short documents compress poorly on their own, while large multi-document frames prevent random access. The dictionary
provides corpus-wide statistics while keeping each document retrievable in one small read. A store directory contains:

``dictionary.zstd``
    The dictionary, trained on serialized token id arrays.
``shard-NNNNNN.tokens``
    The magic bytes ``TOKZSTD1``, the dictionary's SHA-256, then one checksummed frame per document. A frame holds
    little-endian unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by id
    within and across shards.
``index/``, ``shards/``
    Parquet tables with the location of each document's frame and the global token offset of each shard.
``store.json``
    The manifest: dictionary hash, token dtype, end token id, tokenizer hash and shard count. It is written last, so
    its presence marks the store as complete.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import files
from dockcast.llm.frames import deduplicate_by_id, sample_texts
from dockcast.llm.tokenizer import ID_TYPE, TokenEncoder
from dockcast.llm.words import sizes_to_offsets, split_batches
from dockcast.operators.skew import running_sum, with_scans
from dockcast.session import write_with_metrics

# Broadcast the shard metadata table up to this many shards; larger tables use a shuffle hash join.
MAX_BROADCAST_SHARDS = 500_000

MAGIC = b"TOKZSTD1"
_INDEX_SCHEMA = "doc_id long, file string, offset long, length long, n_tokens long, tokens_before long"
_SHARDS_SCHEMA = "file string, first_doc_id long, n_documents long, first_token long"


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression settings.

    The dictionary is trained on at most ``sample_documents`` documents, each truncated to ``sample_bytes`` bytes.
    """

    level: int = 3
    dictionary_bytes: int = 64 * 2**10
    sample_documents: int = 2_000
    sample_bytes: int = 8 * 2**10


class TokenStore:
    """A fully written token store. Opening it raises ``ValueError`` on a dictionary hash mismatch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._uri = files.resolve_uri(spark, folder)
        with files.open_file(f"{self._uri}/store.json") as stream:
            self.description = json.loads(stream.read())
        with files.open_file(f"{self._uri}/dictionary.zstd") as stream:
            self._dictionary = stream.read()
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.description["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {folder} is not the one that the store was written with."
            )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        encoder: TokenEncoder,
        *,
        compression: CompressionConfig = CompressionConfig(),
        n_shards: int | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "TokenStore":
        """Tokenize whole documents and write them to a new or empty directory.

        Spark chooses the number of shards unless ``n_shards`` is set. A null or empty text is stored as just the end
        token. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text. Other
        columns are ignored, and empty input produces an empty store. Task retries are idempotent: they overwrite the
        shard with identical bytes.
        """
        spark = documents.sparkSession
        uri = files.resolve_uri(spark, folder)
        files.create_output_folder(uri)
        texts = documents.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.make_valid_utf8(text_col).alias("text"),
        )
        texts = deduplicate_by_id(texts, "doc_id", "text")
        id_type = "<u2" if encoder.highest_id < 2**16 else "<u4"
        dictionary = _train_dictionary(texts, encoder, id_type, compression)
        with files.create(f"{uri}/dictionary.zstd") as stream:
            stream.write(dictionary)

        partitioned = (
            texts.repartitionByRange(n_shards, "doc_id")
            if n_shards
            else texts.repartitionByRange("doc_id")
        )
        writer = _ShardWriter(uri, encoder, id_type, dictionary, compression.level)
        partitioned.sortWithinPartitions("doc_id").mapInArrow(
            writer.write, _INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")
        shards = _summarize_shards(
            spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
        )
        metrics = write_with_metrics(shards, f"{folder}/shards")

        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "id_type": id_type,
            "end_id": encoder.end_id,
            "tokenizer_sha256": encoder.digest,
            "n_shards": metrics["rows"],
        }
        with files.create(f"{uri}/store.json") as stream:
            stream.write(json.dumps(manifest, indent=2).encode())
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, file, offset, length`` for each document.

        ``start`` is the document's global token offset.
        """
        entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shards = self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")
        # Both hash join strategies preserve runs of entries in file order, so their reads can be coalesced.
        join_strategy = (
            "broadcast"
            if self.description["n_shards"] <= MAX_BROADCAST_SHARDS
            else "shuffle_hash"
        )
        return entries.join(shards.hint(join_strategy), "file").selectExpr(
            "doc_id",
            "first_token + tokens_before AS start",
            "n_tokens",
            "file",
            "offset",
            "length",
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return ``doc_id, start, ids`` for documents whose index entry matches ``where``, reading only their frames.

        ``ids`` holds little-endian unsigned 32-bit integers. A corrupt frame or a shard written with a different
        dictionary raises an error.
        """
        folder = self._uri
        dictionary = self._dictionary
        id_type = self.description["id_type"]
        header = _build_header(dictionary)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            for batch in batches:
                for shard_name in batch["file"].unique().to_pylist():
                    with files.open_file(f"{folder}/{shard_name}") as stream:
                        if stream.read(len(header)) != header:
                            raise ValueError(
                                f"{folder}/{shard_name} was not written with the store's dictionary."
                            )
                for entries, frames in files.read_ranges(folder, batch):
                    ids = [
                        np.frombuffer(decompress(frame), id_type)
                        .astype(ID_TYPE)
                        .tobytes()
                        for frame in frames
                    ]
                    yield entries.select(["doc_id", "start"]).append_column(
                        "ids", pa.array(ids, pa.binary())
                    )

        return (
            self.index()
            .filter(where)
            .mapInArrow(decode_batches, "doc_id long, start long, ids binary")
        )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    encoder: TokenEncoder
    id_type: str
    dictionary: bytes
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's documents as one shard and yield their index entries. Empty partitions are skipped."""
        batches = split_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        shard_name = f"shard-{TaskContext.get().partitionId():06d}.tokens"
        encode = self.encoder.load()
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True, write_dict_id=False
        ).compress
        with files.create(f"{self.folder}/{shard_name}") as stream:
            byte_offset, token_offset = stream.write(_build_header(self.dictionary)), 0
            for batch in chain([first_batch], batches):
                encoded = encode(batch["text"])
                frames = [
                    compress(ids.astype(self.id_type).tobytes()) for ids in encoded
                ]
                lengths, n_tokens = (
                    np.fromiter(map(len, items), np.int64)
                    for items in (frames, encoded)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(shard_name, len(batch)),
                        "offset": byte_offset + sizes_to_offsets(lengths)[:-1],
                        "length": lengths,
                        "n_tokens": n_tokens,
                        "tokens_before": token_offset + sizes_to_offsets(n_tokens)[:-1],
                    }
                )
                byte_offset += stream.write(b"".join(frames))
                token_offset += n_tokens.sum()


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _train_dictionary(
    texts: DataFrame,
    encoder: TokenEncoder,
    id_type: str,
    compression: CompressionConfig,
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.load()
        for batch in split_batches(batches):
            serialized = [
                ids.astype(id_type).tobytes()[: compression.sample_bytes]
                for ids in encode(batch["text"])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(serialized, pa.binary())}
            )

    sample = sample_texts(
        texts, texts.select("doc_id"), compression.sample_documents, seed=0
    )
    samples = [
        bytes(row.ids)
        for row in sorted(
            sample.mapInArrow(serialize, "doc_id long, ids binary").collect()
        )
    ]
    try:
        trained = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which Zstandard also accepts.
        return (MAGIC + b"".join(samples))[: compression.dictionary_bytes]
    return trained.as_bytes()


def _summarize_shards(index: DataFrame) -> DataFrame:
    shards = index.groupBy("file", F.lit(True).alias("store")).agg(
        F.expr("min(doc_id) AS first_doc_id"),
        F.expr("count(*) AS n_documents"),
        F.expr("sum(n_tokens) AS n_tokens"),
    )
    running_totals = with_scans(
        shards, ["store"], ["first_doc_id"], tokens=running_sum("n_tokens")
    )
    return running_totals.selectExpr(
        "file", "first_doc_id", "n_documents", "tokens - n_tokens AS first_token"
    )
