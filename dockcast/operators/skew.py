"""Window functions, ordered aggregations and joins for skewed groups that are too large for one task.

A window or ``collect_list`` sends each group to a single task. That works for a warehouse's time series, which
is bounded by the calendar, but not for hot keys such as a week, which contains every warehouse, or a frequently
updated document. Here rows are range-partitioned by group and sort key, so a large group spans many consecutive
blocks. Each block is processed independently, and only one partial aggregate per block is merged across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.functions.text import quoted
from dockcast.session import (
    checkpoint,
    materialize,
    materialize_measured,
    shuffle_partitions,
)

# Maximum distinct values per column to push down as equality predicates. Above this, a range predicate is used.
MAX_PUSHDOWN_VALUES = 128
# Spark values must be smaller than 2 GiB; leave headroom for the rest of the row.
LARGEST_TEXT_BYTES = 2**31 - 2**20
# Maximum size of the broadcast Bloom filter, in 64-bit words.
SIEVE_WORDS = 2**20

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """A window function split into four SQL templates for evaluation as a parallel scan.

    ``within`` runs inside a block, ``summary`` aggregates a block, ``across`` computes each block's carry
    from the group's block summaries, and ``combine`` merges the block-local result with that carry.
    """

    within: str
    summary: str
    across: str
    combine: str


def running_sum(value_expr: str) -> Scan:
    """Build a scan for the group's cumulative sum, including the current row."""
    return Scan(
        f"sum({value_expr}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"sum({value_expr})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "coalesce({within}, 0) + coalesce({carry}, 0)",
    )


def running_max(value_expr: str) -> Scan:
    """Build a scan for the group's cumulative maximum, including the current row and ignoring nulls."""
    return Scan(
        f"max({value_expr}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"max({value_expr})",
        f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "greatest({within}, {carry})",
    )


def next_value(order_column: str) -> Scan:
    """Build a scan equivalent to ``lead`` on the group's sort column."""
    return Scan(
        f"lead({order_column}) OVER ({{window}})",
        f"min({order_column})",
        "lead({summary}) OVER ({window})",
        "coalesce({within}, {carry})",
    )


def with_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order``. Keys must be non-null."""
    blocks = materialize(_assign_range_blocks(df, [*keys, *order]))
    keys_sql = ", ".join(keys)
    group_window = f"PARTITION BY {keys_sql} ORDER BY _block"
    block_window = f"PARTITION BY {keys_sql}, _block ORDER BY {', '.join(order)}"
    # Only a block's first and last groups can span blocks, so both broadcasts hold at most two rows per partition.
    boundary_keys = blocks.groupBy("_block").agg(
        F.expr(f"inline(array(min(struct({keys_sql})), max(struct({keys_sql}))))")
    )
    carry_exprs = (
        f"{s.across.format(summary=name, window=group_window)} AS _carry_{name}"
        for name, s in scans.items()
    )
    carries = (
        blocks.join(F.broadcast(boundary_keys), [*keys, "_block"], "left_semi")
        .groupBy(*keys, "_block")
        .agg(*(F.expr(f"{s.summary} AS {name}") for name, s in scans.items()))
        .selectExpr(*keys, "_block", *carry_exprs)
    )
    result_exprs = (
        f"{s.combine.format(within=s.within.format(window=block_window), carry=f'_carry_{name}')} AS {name}"
        for name, s in scans.items()
    )
    return blocks.join(F.broadcast(carries), [*keys, "_block"], "left").selectExpr(
        *df.columns, *result_exprs
    )


def split_by_size(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], size: str, limit: int
) -> DataFrame:
    """Add a 1-based ``part`` that splits each group into consecutive chunks with a total size of at most ``limit``.

    ``size`` is a SQL expression for the size of a row. A row larger than the limit gets its own part. To avoid
    processing a whole group in one task, rows are bucketed by start offset, with a bucket width of 7/8 of the limit.
    A row that would push its bucket over the limit also gets its own part.
    """
    if limit < 1:
        raise ValueError("The size of a part leaves no room for its content.")
    bucket_width = limit - limit // 8
    bucketed = (
        with_scans(df, keys, order, _stop=running_sum(size))
        .selectExpr("*", f"(_stop - ({size})) div {bucket_width} AS _stretch")
        .selectExpr(
            *df.columns,
            f"2 * _stretch + int(_stop > _stretch * {bucket_width} + {limit}) AS _run",
        )
    )
    bucketed = materialize(bucketed)
    part_numbers = with_scans(
        bucketed.select(*keys, "_run").distinct(), keys, ["_run"], part=running_sum("1")
    )
    return bucketed.join(part_numbers, [*keys, "_run"]).drop("_run")


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Sort globally and prepend a 1-based row number column. The output partitions preserve the sort order."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = checkpoint(
        sorted_df.withColumns(
            {"_block": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per partition. IDs are consecutive within a partition, so an offset maps its last ID to the running count.
    stats = blocks.groupBy("_block").agg(
        F.expr("count(*) AS n"), F.expr("max(_id) AS last")
    )
    stats = stats.toArrow().sort_by("_block")
    offsets = pa.table(
        {
            "_block": stats["_block"],
            "_shift": pc.subtract(pc.cumulative_sum(stats["n"]), stats["last"]),
        }
    )
    joined = blocks.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_block"
    )
    return joined.selectExpr(f"_id + _shift AS {name}", *df.columns)


def collect_ordered(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: str
) -> DataFrame:
    """Return ``n_rows`` and an ordered array of each SQL expression's non-null values, per group."""
    return _aggregate_ordered(
        df,
        keys,
        order,
        values,
        lambda items: items,
        lambda partials: f"flatten({partials})",
    )


def concat_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    separator: str,
    error_hint: str = "",
    block_expr: str | None = None,
    self_sorting: bool = False,
    **values: str,
) -> DataFrame:
    """Aggregate like :func:`collect_ordered`, but concatenate each array into a string, or null if it is empty.

    If the combined strings exceed the row size limit, the query fails with ``error_hint`` appended to the message.

    For rows that are stored sorted, pass ``block_expr`` to skip the sampling and shuffle of range partitioning. This
    SQL expression must split each group into non-overlapping ranges of ``order``, each small enough for one task.

    Set ``self_sorting`` if the values sort in the same order as their rows, to avoid collecting the ``order`` columns.
    """

    def concat_items(items: str) -> str:
        return f"if(size({items}) > 0, array_join({items}, {quoted(separator)}), NULL)"

    n_bytes = " + ".join(
        f"nvl(sum(octet_length({name}) + {len(separator.encode())}), 0)"
        for name in values
    )
    message = quoted(
        f"The text for one {keys[0]} is larger than a Spark value can be. {error_hint}"
    )

    def merge_partials(partials: str) -> str:
        return f"if({n_bytes} > {LARGEST_TEXT_BYTES}, raise_error({message}), {concat_items(partials)})"

    return _aggregate_ordered(
        df, keys, order, values, concat_items, merge_partials, block_expr, self_sorting
    )


def salted_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a lookup ``table`` that has one row per key.

    The salt is a hash of ``spread_by``. Each lookup row is replicated only for the salts that occur with its
    key, so rare keys add no overhead. ``rows`` is read twice.
    """
    n_salts = shuffle_partitions(rows.sparkSession)
    salted = rows.selectExpr("*", f"pmod(xxhash64({spread_by}), {n_salts}) AS _salt")
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def adaptive_skew_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table so that adaptive query execution (AQE) can split skewed keys in ``df``.

    Spark does not split a skewed partition when a downstream window or aggregate could reuse the join's partitioning.
    Adding a hash of the keys as an extra join key prevents that reuse without changing the result.
    """
    # Cast to string so that equal values of different numeric widths hash identically.
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _hash"
    left, right = (side.selectExpr("*", key_hash) for side in (df, table))
    joined = left.join(right, [*keys, "_hash"], how).drop("_hash")
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def flag_unmatched(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Flag rows that definitely have no match in ``keys_df`` as ``_unmatched``, without shuffling ``df``.

    Only unflagged rows still need to be joined. The keys are broadcast as a blocked Bloom filter (Putze et al., 2007),
    sized for ``n_keys`` and capped at ``SIEVE_WORDS``. An undersized filter flags fewer rows, but never a matching row.
    """
    # Cast to string so that equal values of different numeric widths hash identically.
    keys_sql = ", ".join(f"string({name})" for name in keys_df.columns)
    word_index = f"pmod(xxhash64({keys_sql}), {min(n_keys // 4 + 1, SIEVE_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({keys_sql}), {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left")
    return joined.select(
        *df.columns, F.expr(f"(({bitmask}) & ~nvl(_bits, 0L)) != 0 AS _unmatched")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df``, using all its columns as join keys.

    The keys are deduplicated and materialized first. Accurate size statistics let Spark decide when to filter the
    scan with them instead of shuffling ``df``.
    """
    return adaptive_skew_join(
        df, materialize(keys_df.distinct()), keys_df.columns, "left_semi"
    )


def semi_join_with_pushdown(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Filter like :func:`semi_join`, adding predicate pushdown for sorted Parquet files.

    The join keys are ``on``, which defaults to all columns of ``keys_df``. Predicates on every column of ``keys_df``
    are pushed down so the scan can skip non-matching row groups and pages. Pass an empty ``on`` to apply only the
    pushdown, when the caller's own join drops the remaining unmatched rows.
    """
    bounds = {
        f"{agg}_{name}": f"string({agg}({name}))"
        for name in keys_df.columns
        for agg in ("min", "max")
    }
    null_flags = {
        f"null_{name}": f"bool_or({name} IS NULL)" for name in keys_df.columns
    }
    distinct_counts = {
        f"n_{name}": f"approx_count_distinct({name}, 0.15)" for name in keys_df.columns
    }
    keys_df, stats = materialize_measured(
        keys_df.distinct(), **bounds, **null_flags, **distinct_counts
    )
    for name, data_type in keys_df.dtypes:
        values = None
        if stats[f"n_{name}"] <= 2 * MAX_PUSHDOWN_VALUES:
            values = (
                keys_df.selectExpr(f"string({name})")
                .dropna()
                .distinct()
                .take(MAX_PUSHDOWN_VALUES + 1)
            )
        if values is not None and len(values) <= MAX_PUSHDOWN_VALUES:
            predicates = [
                f"{name} = cast({quoted(value)} AS {data_type})" for (value,) in values
            ]
        else:
            low, high = (
                f"cast({quoted(stats[f'{agg}_{name}'])} AS {data_type})"
                for agg in ("min", "max")
            )
            predicates = [f"{name} >= {low} AND {name} <= {high}"]
        condition = " OR ".join(
            [*predicates, f"{name} IS NULL" if stats[f"null_{name}"] else "false"]
        )
        # Invalid UTF-8 does not round-trip through Python, so such values cannot be pushed down as literals.
        if "\ufffd" not in condition:
            df = df.filter(condition)
    on = list(keys_df.columns if on is None else on)
    return adaptive_skew_join(df, keys_df.select(*on), on, "left_semi") if on else df


def _assign_range_blocks(
    df: DataFrame, order: Sequence[str], block_expr: str | None = None
) -> DataFrame:
    """Add a ``_block`` ID for each range of the sort order.

    Without ``block_expr``, range boundaries are sampled and may vary between evaluations, so use the result only once.
    """
    if block_expr:
        return df.selectExpr("*", f"{block_expr} AS _block")
    return df.repartitionByRange(*order).selectExpr(
        "*", "spark_partition_id() AS _block"
    )


def _aggregate_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    build_partial: Callable[[str], str],
    merge_partials: Callable[[str], str],
    block_expr: str | None = None,
    self_sorting: bool = False,
) -> DataFrame:
    """Sort and aggregate each block independently, so a group's final task only concatenates partial results."""

    def collect_sorted(value_expr: str, sort_cols: Sequence[str]) -> str:
        if not sort_cols:
            return f"sort_array(collect_list({value_expr}))"
        item = f"if(({value_expr}) IS NOT NULL, struct({', '.join(sort_cols)}, {value_expr} AS item), NULL)"
        return f"sort_array(collect_list({item})).item"

    block_sort_cols = [] if self_sorting else order
    partials = (
        _assign_range_blocks(df, [*keys, *order], block_expr)
        .groupBy(*keys, "_block")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"min(struct({', '.join(order)})) AS _first"),
            *(
                F.expr(
                    f"{build_partial(collect_sorted(sql, block_sort_cols))} AS {name}"
                )
                for name, sql in values.items()
            ),
        )
    )
    return partials.groupBy(*keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        *(
            F.expr(
                f"{merge_partials(collect_sorted(name, ['_first', '_block']))} AS {name}"
            )
            for name in values
        ),
    )
