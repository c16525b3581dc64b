"""Render forecast rows as text documents for the knowledge base."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions import capacity
from dockcast.functions.text import render_template, label_to_phrase
from dockcast.operators.skew import split_by_size, concat_ordered, collect_ordered
from dockcast.schemas import DOCUMENT_SCHEMA, validate_filters

WAREHOUSE_TYPE = "warehouse"
SUMMARY_TYPE = "network_summary"

# Document templates. Any edit invalidates the stored texts and their embeddings.
WAREHOUSE_TEMPLATE = """\
Week {week} - Warehouse {warehouse}

Forecasted inbound volume: {forecast} units.
Capacity: {capacity} units.
Utilization: {utilization}.

This warehouse {status}."""
STATUS_PHRASES = {
    "critical_overflow": "is significantly over capacity",
    "overflow": "exceeds its capacity",
    "high": "is operating close to capacity",
    "normal": "is operating within capacity limits",
}
TREND_TEMPLATE = "{trend} compared to last week."
TREND_PHRASES = {
    "increase": "There is a strong increase in inbound",
    "decrease": "There is a significant decrease in inbound",
    "stable": "Inbound volume is relatively stable",
}
SUMMARY_TEMPLATE = """\
Week {week} - Network Summary{part}

Warehouses over capacity:
{over_capacity}

Warehouses near capacity:
{near_capacity}

Underutilised warehouses:
{underutilised}"""
PART_TEMPLATE = " (part {part} of {n_parts})"
SIZED_PART_TEMPLATE = " (part {part})"

_BAND_MEMBERS = {
    "over_capacity": "if(band = 'over', warehouse, NULL)",
    "near_capacity": "if(band = 'near', warehouse, NULL)",
    "underutilised": "if(band = 'under', warehouse, NULL)",
}


def with_warehouse_text(features_df: DataFrame) -> DataFrame:
    """Add a ``text`` column describing each forecast row. A warehouse's first week has no trend sentence."""
    metrics_text = render_template(
        WAREHOUSE_TEMPLATE,
        forecast="format_number(forecast, 0)",
        capacity="format_number(capacity, 0)",
        # rint rounds half to even, so 12.5 is rendered as 12.
        utilization="coalesce(bigint(rint(utilization * 100)) || '%', 'n/a')",
        status=label_to_phrase("status", STATUS_PHRASES),
    )
    trend_text = render_template(
        TREND_TEMPLATE, trend=label_to_phrase("_trend", TREND_PHRASES)
    )
    return (
        features_df.withColumn("_trend", capacity.trend())
        .withColumn("text", F.concat_ws("\n\n", metrics_text, trend_text))
        .drop("_trend")
    )


def list_warehouses_by_band(features_df: DataFrame) -> DataFrame:
    """Return ``n_warehouses`` and the full sorted list of warehouses in each capacity band, per week."""
    band_lists = collect_ordered(
        _band_members(features_df), ["week"], ["warehouse"], **_BAND_MEMBERS
    )
    return band_lists.withColumnRenamed("n_rows", "n_warehouses")


def network_summaries(
    features_df: DataFrame, n_parts: int = 1, block_expr: str | None = None
) -> DataFrame:
    """Build one summary ``text`` per week and ``part``, listing the warehouses in each capacity band.

    By default each week has a single part, regardless of size. With more parts, a warehouse always hashes to the same
    one, so a revision rewrites only that part. Pass ``block_expr`` if the rows are stored sorted by week and warehouse;
    see :func:`dockcast.operators.skew.concat_ordered`.
    """
    members = _band_members(features_df).withColumn("part", summary_part(n_parts))
    error_hint = "Pass a larger summary_parts (--summary-parts)."
    band_lists = concat_ordered(
        members,
        ["week", "part"],
        ["warehouse"],
        ", ",
        error_hint,
        block_expr,
        self_sorting=True,
        **_BAND_MEMBERS,
    )
    return _render_summaries(
        band_lists,
        (
            render_template(PART_TEMPLATE, n_parts=str(n_parts))
            if n_parts > 1
            else F.lit("")
        ),
    )


def size_limited_summaries(features_df: DataFrame, characters: int) -> DataFrame:
    """Build summaries like :func:`network_summaries`, splitting each week into parts no longer than ``characters``.

    Parts cover consecutive ranges of warehouse names. A name that is too long to fit gets its own part.
    """
    members = _band_members(features_df).selectExpr(
        "week", "if(band IS NULL, NULL, warehouse) AS warehouse", "band"
    )
    longest_heading = {"week": -(2**31), "part": SIZED_PART_TEMPLATE.format(part=2**31)}
    char_budget = characters - len(
        SUMMARY_TEMPLATE.format(
            **longest_heading, **dict.fromkeys(_BAND_MEMBERS, "None")
        )
    )
    parts = split_by_size(
        members.distinct(),
        ["week"],
        ["warehouse"],
        "coalesce(length(warehouse) + 2, 0)",
        char_budget,
    )
    band_aggs = (
        F.expr(
            f"if(count({member}) > 0, array_join(sort_array(collect_list({member})), ', '), NULL) AS {band}"
        )
        for band, member in _BAND_MEMBERS.items()
    )
    return _render_summaries(
        parts.groupBy("week", "part").agg(*band_aggs),
        render_template(SIZED_PART_TEMPLATE),
    )


def summary_part(n_parts: int) -> Column:
    """Hash each warehouse to a 1-based part number of the weekly summary."""
    if n_parts < 1:
        raise ValueError(f"A summary needs at least one part, not {n_parts}.")
    return F.expr(f"int(pmod(xxhash64(warehouse), {n_parts:d})) + 1")


def document_id(subject: str = "warehouse") -> Column:
    """Build a deterministic ID from a document's type, week and subject.

    The ID is stable across task retries and reruns, so the index re-embeds a document only when its text changes.
    """
    return F.expr(f"md5(concat_ws('|', doc_type, string(week), {subject}))")


def warehouse_documents(features_df: DataFrame) -> DataFrame:
    """Build one knowledge base document per forecast row."""
    texts = with_warehouse_text(features_df).selectExpr(
        "*", f"'{WAREHOUSE_TYPE}' AS doc_type"
    )
    return texts.withColumn("id", document_id()).select(*DOCUMENT_SCHEMA)


def summary_documents(
    features_df: DataFrame, n_parts: int = 1, block_expr: str | None = None
) -> DataFrame:
    """Build one summary document per forecast week, or per week and part if ``n_parts`` is greater than 1."""
    texts = network_summaries(features_df, n_parts, block_expr).selectExpr(
        "*", f"'{SUMMARY_TYPE}' AS doc_type", "string(NULL) AS warehouse"
    )
    return texts.withColumn("id", document_id("string(nullif(part, 1))")).select(
        *DOCUMENT_SCHEMA
    )


def knowledge_base(
    features_df: DataFrame, summary_parts: int = 1, block_expr: str | None = None
) -> DataFrame:
    """Union the warehouse and summary documents. ``features_df`` is read more than once, so materialize it first."""
    return warehouse_documents(features_df).unionByName(
        summary_documents(features_df, summary_parts, block_expr)
    )


def filter_documents(documents: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the documents whose metadata matches every equality filter. ``None`` matches null."""
    validate_filters(filters)
    for name, value in filters.items():
        documents = documents.filter(
            F.isnull(name) if value is None else F.col(name) == value
        )
    return documents


def _render_summaries(band_lists: DataFrame, part_label: Column) -> DataFrame:
    band_exprs = {band: f"coalesce({band}, 'None')" for band in _BAND_MEMBERS}
    return band_lists.withColumn(
        "text", render_template(SUMMARY_TEMPLATE, part=part_label, **band_exprs)
    ).select("week", "part", "text")


def _band_members(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("band", capacity.band()).select(
        "week", "warehouse", "band"
    )
