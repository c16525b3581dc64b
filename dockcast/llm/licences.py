"""Licence detection by hashing normalized text, using only DataFrame operations.

Each text is normalized, and its SHA-256 digest is hash-joined to the digests of known licence texts. The same is
done for each paragraph and line, to detect notices and statements embedded in other content. Only exact matches of
an entire known text count: a licence with a changed or added word is a different licence and is not reported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.text import quoted
from dockcast.llm.frames import temp_column_name
from dockcast.llm.known_licences import (
    TERMS,
    licence_names,
    licence_texts,
    statement_prefixes,
)
from dockcast.session import materialize_measured

# Words treated as equivalent. Articles are normalized before spaces are removed, or "a GPL" would become "AGPL".
EQUIVALENT_WORDS = {" & ": " and ", "under a ": "under the ", "under an ": "under the "}
# Spelling variants, normalized after lowercasing and removing spaces and punctuation.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "favour": "favor",
    "whilst": "while",
    "wilful": "willful",
    "copyrightowner": "copyrightholder",
    "noderivs": "noderivatives",
    "https": "http",
}

# Maximum number of known digests to broadcast; larger tables use a shuffle join.
BROADCAST_DIGESTS = 500_000

# Matches a line starting with a copyright notice, plus an optional "All rights reserved" line below it. A symbol,
# year or placeholder is required because a wrapped line of licence text can also start with "copyright notice".
_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    rf"\n{_LINE_PREFIX}(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{{4}}|[<\[{{])|\(c\)[ \t]*+[0-9]{{4}}|©)[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}(?![^\n]))?"
)


def normalize_licence_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits and newlines.

    Equivalent words and spellings are normalized, and the result starts with a newline.
    """
    text = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text)), _COPYRIGHT_LINE, "\n")
    text = _replace(text, {**EQUIVALENT_WORDS, " ": ""})
    return _replace(
        F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", ""), EQUIVALENT_SPELLINGS
    )


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in ``licence, terms, text`` rows. Use a union to add your own, such as the full SPDX list."""

    def create_licence_df(rows) -> DataFrame:
        values = ", ".join(f"({', '.join(map(quoted, row))})" for row in rows)
        return spark.sql(
            f"SELECT * FROM VALUES {values} AS known(licence, terms, text)"
        )

    prefixes = F.expr(f"explode(array({', '.join(map(quoted, statement_prefixes()))}))")
    statements = create_licence_df(licence_names()).withColumn("opening", prefixes)
    return create_licence_df(licence_texts()).union(
        statements.selectExpr("licence", "terms", "concat(opening, ' ', text)")
    )


def find_licences(
    documents: DataFrame,
    known: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one ``doc_id, licence, terms, scope`` row per match, where ``scope`` is text, paragraph or line.

    A match that fits multiple scopes is reported once, under the widest. Lines are delimited by newlines, and
    paragraphs by lines without a letter or digit. ``known`` has columns ``licence, terms, text`` and defaults to
    :func:`known_licences`; a text listed under multiple licences matches all of them. Null and empty texts never
    match, and long texts are not truncated. Every row is scanned, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    known = known_licences(documents.sparkSession) if known is None else known
    normalized_text = _remove_newlines(normalize_licence_text(F.col("text")))
    normalized_licences = known.select(
        "licence", "terms", F.explode(F.array(normalized_text)).alias("wording")
    )
    digests, metrics = materialize_measured(
        normalized_licences.filter("wording != ''")
        .select(
            "licence",
            "terms",
            _digest("wording"),
            F.octet_length("wording").alias("n_bytes"),
        )
        .distinct(),
        shortest="nvl(min(n_bytes), 1)",
        longest="nvl(max(n_bytes), 0)",
    )
    if metrics["rows"] <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)

    def tag_with_scope(scope: str, segments: Column) -> Column:
        return F.transform(
            segments,
            lambda segment: F.struct(
                F.lit(scope).alias("scope"), segment.alias("wording")
            ),
        )

    def keep_if_multiple(items: Column) -> Column:
        return F.slice(items, 1, F.when(F.size(items) > 1, F.size(items)).otherwise(0))

    paragraphs = F.split(
        F.btrim(normalize_licence_text(F.col(text_col)), F.lit("\n")), "\n\n+"
    )
    doc_paragraphs = documents.select(
        F.col(id_col).alias("doc_id"),
        F.explode(F.array(paragraphs)).alias("paragraphs"),
    )
    multiline_paragraphs = F.filter(
        "paragraphs", lambda paragraph: paragraph.contains("\n")
    )
    candidates = F.concat(
        tag_with_scope(
            "text", F.array(_remove_newlines(F.array_join("paragraphs", "")))
        ),
        tag_with_scope(
            "paragraph",
            F.transform(keep_if_multiple(F.col("paragraphs")), _remove_newlines),
        ),
        tag_with_scope(
            "line",
            F.flatten(
                F.transform(
                    multiline_paragraphs, lambda paragraph: F.split(paragraph, "\n")
                )
            ),
        ),
    )
    return (
        doc_paragraphs.select("doc_id", F.inline(candidates))
        .filter(
            F.octet_length("wording").between(metrics["shortest"], metrics["longest"])
        )
        .select("doc_id", "scope", _digest("wording"))
        .join(digests, "digest")
        .select("doc_id", "licence", "terms", "scope")
    )


def with_licences(
    documents: DataFrame,
    known: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the :func:`find_licences` matches, aggregated by id, to each row, overwriting columns of the same names.

    ``licences`` is sorted and deduplicated, ``n_matches`` is the match count, and ``terms`` holds the most
    restrictive terms, or null. Terms not in ``TERMS`` rank as most restrictive. Rows with a null id get no matches.
    """
    join_key = temp_column_name()
    summary_col = temp_column_name()
    rank = F.nullif(
        F.array_position(F.array(*map(F.lit, TERMS)), F.col("terms")), F.lit(0)
    )
    strictest_terms = F.max(F.struct(F.coalesce(rank, F.lit(len(TERMS) + 1)), "terms"))[
        "terms"
    ]
    summary = F.struct(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        strictest_terms.alias("terms"),
        F.count("*").alias("n"),
    )
    matches = (
        find_licences(documents, known, id_col, text_col)
        .groupBy("doc_id")
        .agg(summary)
        .toDF(join_key, summary_col)
    )
    columns = {
        "licences": F.coalesce(
            F.col(summary_col)["licences"], F.array().cast("array<string>")
        ),
        "terms": F.col(summary_col)["terms"],
        "n_matches": F.coalesce(F.col(summary_col)["n"], F.lit(0)),
    }
    return (
        documents.join(matches, F.col(id_col) == F.col(join_key), "left")
        .withColumns(columns)
        .drop(join_key, summary_col)
    )


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _remove_newlines(lines: Column) -> Column:
    return _replace(lines, {"\n": ""})


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256)).alias("digest")
