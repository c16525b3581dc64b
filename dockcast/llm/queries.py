"""Predefined corpus queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import warc
from dockcast.llm.jaccard import JaccardJoin
from dockcast.llm.licences import with_licences
from dockcast.llm.mixing import SourceMix, cycle_weights
from dockcast.llm.packing import tokenize_and_chunk, pack
from dockcast.llm.pivot_search import PivotIndex, quantise
from dockcast.llm.quality_classifier import QualityClassifier
from dockcast.llm.quality_rules import QualityRules
from dockcast.llm.token_store import TokenStore
from dockcast.llm.tokenizer import ID_TYPE, TokenEncoder
from dockcast.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule, apply_rules
from dockcast.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SOURCE_MIX = SourceMix(total_share=1.5, max_epochs=2)
SOURCE_WEIGHTS = [3, 1, 2]
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the held-out third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = QualityClassifier.fit(documents, training_labels(spark, data_dir)).score(
        documents
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with revisit records for duplicate payloads, then normalise and read them back."""
    scratch_dir = new_scratch_path(spark, "archives")
    streams = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        f"{scratch_dir}/streams",
        min_revisit_bytes=0,
    )
    warc.normalise_archives(streams, f"{scratch_dir}/records")
    return warc.read_records(spark, f"{scratch_dir}/records").select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to character models trained on the rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = UrlFilter.fit(apply_rules(pages, URL_RULES)).judge(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens, splitting longer documents into chunks."""
    chunks = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, find the top 10 other vectors by inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), 10, exclude_same_id=True
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences in each document and report their most restrictive terms."""
    annotated = with_licences(read_table(spark, data_dir, "documents"))
    return annotated.selectExpr(
        "doc_id",
        "nullif(array_join(licences, ' AND '), '') AS licence",
        "terms",
        "n_matches",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a weighted source mix of 1.5 times the corpus size, with at most two epochs per source."""
    documents = read_table(spark, data_dir, "documents")
    mix_plan = SOURCE_MIX.plan(documents, cycle_weights(documents, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip token ids through a compressed store and return each document's offset, token count and checksum."""
    encoder = _load_encoder(spark, tokenizer_dir, end_id=2)
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        encoder,
    )
    return store.read().selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using two fixed thresholds, then rules learned from quality labels."""
    documents = read_table(spark, data_dir, "documents")
    classified = (
        QualityRules().fit(documents, training_labels(spark, data_dir)).judge(documents)
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the quality labels as ``doc_id, label``. A third is held out for testing."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents, ending each with token id 0, and split them into chunks that fit in a sequence."""
    return tokenize_and_chunk(
        documents,
        _load_encoder(documents.sparkSession, tokenizer_dir, end_id=0),
        SEQUENCE_TOKENS,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _load_encoder(
    spark: SparkSession, tokenizer_dir: str | None, end_id: int
) -> TokenEncoder:
    return TokenEncoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )
