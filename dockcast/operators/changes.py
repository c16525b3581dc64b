"""Change data capture (CDC): diff two table versions and apply a change feed to a snapshot.

A feed has the document columns plus ``change_type`` and ``version``. Rows may be late or duplicated, and are
ordered only by ``version``. Every change other than a ``delete`` is an upsert of the full document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.skew import next_value, semi_join, running_sum, with_scans
from dockcast.schemas import DOCUMENT_SCHEMA

FIELDS = [name for name in DOCUMENT_SCHEMA if name != "id"]


def compare(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    deletes: bool = True,
) -> DataFrame:
    """Join two versions on ``key_cols`` and label each row ``insert``, ``update``, ``delete`` or ``unchanged``.

    Each row has its new values (or last known values if deleted), with the old values in the ``before`` struct.
    If ``deletes`` is false, ``new_df`` is treated as a partial snapshot and keys missing from it are omitted.
    """
    values_struct = f"struct({', '.join(value_cols)})"
    joined_df = new_df.selectExpr(*key_cols, f"{values_struct} AS after").join(
        old_df.selectExpr(*key_cols, f"{values_struct} AS before"),
        list(key_cols),
        "full" if deletes else "left",
    )
    return joined_df.selectExpr(
        *key_cols,
        *(f"coalesce(after, before).{name} AS {name}" for name in value_cols),
        """CASE WHEN before IS NULL THEN 'insert'
                WHEN after IS NULL THEN 'delete'
                WHEN after != before THEN 'update'
                ELSE 'unchanged' END AS change_type""",
        "before",
    )


def document_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the documents that differ between two versions. ``text_changed`` flags those with stale vectors."""
    return (
        compare(old_df, new_df, ["id"], FIELDS)
        .filter("change_type != 'unchanged'")
        .selectExpr(
            *DOCUMENT_SCHEMA,
            "change_type",
            "change_type != 'update' OR NOT text <=> before.text AS text_changed",
        )
    )


def get_latest_changes(feed_df: DataFrame) -> DataFrame:
    """Return the change with the highest version for each id."""
    latest = F.expr(
        f"max_by(struct({', '.join(FIELDS)}, change_type, version), version) AS latest"
    )
    return feed_df.groupBy("id").agg(latest).select("id", "latest.*")


def net_changes(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the net :func:`document_changes` from applying the feed to the snapshot, comparing only the feed's ids."""
    affected_df = semi_join(snapshot_df, feed_df.select("id"))
    return document_changes(
        affected_df, get_latest_changes(feed_df).filter("change_type != 'delete'")
    )


def apply_change_feed(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Apply the feed's upserts and deletes to the snapshot and return the resulting documents."""
    latest_df = get_latest_changes(feed_df)
    unchanged_df = snapshot_df.join(latest_df, "id", "left_anti")
    return unchanged_df.select(*DOCUMENT_SCHEMA).unionByName(
        latest_df.filter("change_type != 'delete'").select(*DOCUMENT_SCHEMA)
    )


def history(snapshot_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per document state, numbered by ``edition``, with its validity range.

    ``from_version`` is null for the snapshot state, and the exclusive ``to_version`` is null for the current state.
    Ranges are computed from ids and versions alone, so the document text is shuffled only once.
    """
    events_df = snapshot_df.selectExpr(
        "id", "bigint(NULL) AS version", "1 AS n_states"
    ).unionByName(
        feed_df.selectExpr(
            "id", "version", "int(change_type != 'delete') AS n_states"
        ).distinct()
    )
    ranges_df = with_scans(
        events_df,
        ["id"],
        ["version"],
        edition=running_sum("n_states"),
        to_version=next_value("version"),
    )
    upserts_df = feed_df.filter("change_type != 'delete'").dropDuplicates(
        ["id", "version"]
    )
    columns = [
        "id",
        "int(edition) AS edition",
        "version AS from_version",
        "to_version",
        *FIELDS,
    ]
    initial_states_df = snapshot_df.join(
        ranges_df.filter("version IS NULL"), "id"
    ).selectExpr(*columns)
    return initial_states_df.unionByName(
        upserts_df.join(ranges_df, ["id", "version"]).selectExpr(*columns)
    )
