"""Synthetic documents for testing the corpus operators."""

import random
import re

import pyarrow as pa

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï cödé\u00a0not\u2003split 𠮷😀 e\u0301 ΟΔΟΣ İ",
    "nul\x00inside \x1f and \x85 others",
    "  padded\r\nlines \r\n\r\npadded\r\n",
]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def table(spark, schema, rows):
    """Create a DataFrame from rows and an Arrow schema. Missing trailing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_documents_df(spark, texts):
    return table(spark, DOCUMENTS, enumerate(texts)).repartition(3)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)
