"""Find warehouse mentions in documents, for any number of warehouse names.

Texts and names are tokenized into segments: runs of letters and numbers, or any other single character. A mention is
a sequence of whole segments, so each name's first segment and segment count reduce a text to a few candidate n-grams,
which are then joined to the names. Neither side is broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.arrays import let, value_counts
from dockcast.operators.skew import adaptive_skew_join
from dockcast.session import materialize


def warehouse_mentions(documents: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return one row per document and mentioned warehouse.

    A mention is an exact name match with no letter or number directly before or after it. ``n_mentions`` includes
    overlapping matches and matches within a longer name. ``is_own`` indicates whether the document belongs to that
    warehouse.
    """
    names = warehouses.filter("warehouse != ''").selectExpr("warehouse AS name")
    widths_by_prefix = materialize(
        names.selectExpr(f"{_segments_sql('name')} AS segments")
        .groupBy(F.expr("segments[0] AS head"))
        .agg(F.expr("collect_set(size(segments)) AS widths"))
    )
    document_segments = documents.selectExpr(
        "id", f"explode(array_distinct({_segments_sql('text')})) AS head"
    )
    prefix_matches = (
        adaptive_skew_join(document_segments, widths_by_prefix, ["head"])
        .groupBy("id")
        .agg(F.expr("map_from_entries(collect_list(struct(head, widths))) AS widths"))
    )

    def is_boundary(index_expr: str) -> str:
        return (
            rf"NOT coalesce(get(segments, {index_expr}), '') RLIKE r'^[\p{{L}}\p{{N}}]'"
        )

    widths = f"filter(coalesce(widths[segment], array()), n -> {is_boundary('i - 1')} AND {is_boundary('i + n')})"
    ngrams = f"transform({widths}, n -> if(i + n <= size(segments), array_join(slice(segments, i + 1, n), ''), ''))"
    candidates = let(
        "segments",
        _segments_sql("text"),
        f"flatten(transform(segments, (segment, i) -> {ngrams}))",
    )
    candidate_counts = documents.join(prefix_matches, "id").selectExpr(
        "id",
        "warehouse",
        "week",
        "doc_type",
        f"inline({value_counts(candidates, 'name')})",
    )
    return adaptive_skew_join(candidate_counts, names, ["name"]).selectExpr(
        "id",
        "name AS warehouse",
        "week",
        "doc_type",
        "n AS n_mentions",
        "warehouse <=> name AS is_own",
    )


def _segments_sql(text: str) -> str:
    return rf"regexp_extract_all({text}, r'(?s)[\p{{L}}\p{{N}}]+|.', 0)"
