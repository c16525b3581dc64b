"""Versioned Parquet tables with primary keys, atomic commits and idempotent merges.

Overwriting a Parquet table destroys it if the job fails midway, and rewriting it for a few changes costs as much as a
full rebuild. So every write goes to a new directory, and a small manifest (``release.json``) then lists the table's
directories: its ``base`` and, after merges, a delta (``recent``) whose rows override base rows with the same key. A
catalog view exposes them under the table's name. Nothing is overwritten or deleted, and a table has one writer at a
time.

A pre-existing table with the same name is adopted: it is left unchanged and serves reads until the first replace.
It is then renamed to ``<name>_adopted_<version>``, for its owner to drop.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dockcast.functions.text import quoted
from dockcast.operators.changes import compare
from dockcast.operators.skew import semi_join_with_pushdown, flag_unmatched
from dockcast.schemas import Columns, to_ddl
from dockcast.session import FinishedRowsSink, Scratch, write_with_metrics
from dockcast.sources.files import exists, write_text_atomically, read_text
from dockcast.sources.inputs import conform

if TYPE_CHECKING:
    from dockcast.sources.workspace import Store

VersionMetadata = Mapping[str, Any]

# Up to this many delta rows, Spark can broadcast their keys, which is cheaper than a pre-filter's second base scan.
_FEW_RECENT = 50_000


@dataclass(frozen=True)
class TableSpec:
    """A table's name, visible columns and primary key, plus the hidden columns that jobs use internally.

    A merge target is sorted by the ``order`` columns, so that lookups on them can skip most of the data.
    Files are compressed with ``codec``, which defaults to the session's codec.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    hidden: Columns = field(default_factory=dict)
    change_feed: bool = False
    order: tuple[str, ...] = ()
    codec: str | None = None


class TableVersion(NamedTuple):
    """The manifest of a table version: its data directories and the job metadata (``notes``) committed with them.

    The ``changes`` of all versions after ``feed_start`` are complete. ``n_recent`` is the row count of the ``recent``
    delta, and ``allowance`` is how many more rows merges may write to it before that has cost as much as compacting
    into a new base. ``arranged`` means that the base files are known to be sorted and non-overlapping.
    """

    version: int
    columns: Columns
    hidden: Columns
    notes: VersionMetadata
    base: str | None = None
    recent: str | None = None
    changes: str | None = None
    allowance: int = 0
    feed_start: int = 0
    cleared_in: int = 0
    n_recent: int = 0
    arranged: bool = False


class Table:
    """A versioned table. Its key columns are non-null and uniquely identify a row."""

    def __init__(self, store: "Store", spec: TableSpec) -> None:
        self.store = store
        self.spec = spec
        self.name = f"{store.schema}.{spec.name}"
        self.folder = f"{store.location}/{spec.name}"
        self._spark = store.spark
        self._stored = {**spec.columns, **spec.hidden, "change_type": "string"}

    def create(self) -> "Table":
        """Register the schema and table in the catalog if missing, and enable the change feed if the spec has one."""
        if not self.is_adopted:
            self._register(self._latest())
        elif self.spec.change_feed and not self.has_change_feed:
            self._spark.sql(
                f"ALTER {self._kind()} {self.name} SET TBLPROPERTIES ('change_feed' = 'true')"
            )
        return self

    def clear(self) -> None:
        """Truncate the table by committing an empty version. Data files are not deleted."""
        version = self.version + 1
        self._commit(
            self._blank(version)._replace(feed_start=version, cleared_in=version)
        )

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._release_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    @property
    def is_written(self) -> bool:
        """Whether a job has written a result, even an empty one."""
        return self._latest().base is not None

    @property
    def is_adopted(self) -> bool:
        """Whether the name still refers to a table created outside this library."""
        properties = self._properties()
        return properties is not None and "dockcast_release" not in properties

    @property
    def has_change_feed(self) -> bool:
        """Whether the table properties enable the change feed, which records what each :meth:`replace` changes."""
        return (self._properties() or {}).get("change_feed") == "true"

    @property
    def notes(self) -> VersionMetadata:
        """The metadata from the last replace, as updated by later merges."""
        return self._latest().notes

    @property
    def stored_block(self) -> str | None:
        """A SQL expression for the file split of a row from :meth:`read`, if splits cover disjoint sort key ranges.

        None if the table is adopted, has delta rows or was not written as ``arranged``.
        """
        latest = self._latest()
        is_sorted = latest.arranged and not latest.recent and not self.is_adopted
        return (
            "struct(_metadata.file_name, _metadata.file_block_start)"
            if is_sorted
            else None
        )

    def bookmark(self) -> str | None:
        """Return the current position for change feed consumers. None if adopted, since changes are then untracked."""
        return None if self.is_adopted else f"{self.folder}@{self.version}"

    def changes_since(self, bookmark: str | None) -> DataFrame | None:
        """Return the :meth:`changes` since a bookmark, or None if the change history is incomplete."""
        table_dir, _, version = (bookmark or "").rpartition("@")
        is_complete = (
            table_dir == self.folder
            and int(version) >= self._latest().feed_start
            and not self.is_adopted
        )
        return self.changes(after=int(version)) if is_complete else None

    def progress_folder(self) -> str:
        """Return the checkpoint location of the stream that writes to this table. A cleared table gets a new one."""
        return f"{self.folder}/_stream-{self._latest().cleared_in}"

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the result, unless the table is adopted."""
        if self.is_adopted:
            return self._spark.table(self.name)
        return self._visible(self.entries())

    def read_with_changes(self, after: int) -> DataFrame:
        """Return :meth:`read`, left-joined with the ``change_type`` of the :meth:`changes` after a version.

        If the base is unchanged since that version, only delta rows can have changed, so only they are joined.
        """
        latest = self._latest()
        key_cols = list(self.spec.key)
        changed_keys = self.changes(after).select(*key_cols, "change_type")
        if not (
            latest.recent
            and 0 < after <= latest.version
            and self._release(after).base == latest.base
        ):
            return self.read().join(changed_keys, key_cols, "left")
        delta_df = self._read(latest.recent)
        unchanged_df = self._visible(
            self._without(self._read(latest.base), delta_df, latest.n_recent)
        )
        return (
            self._visible(delta_df)
            .join(changed_keys, key_cols, "left")
            .unionByName(unchanged_df, allowMissingColumns=True)
        )

    def entries(
        self, lookup_keys: DataFrame | None = None, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest entry per key, with hidden columns and ``change_type``, including tombstones.

        ``lookup_keys`` and ``on`` filter the entries, as in :func:`dockcast.operators.skew.semi_join_with_pushdown`.
        """
        manifest = self._latest()
        entries = self._overlaid(
            manifest.base, manifest.recent, n_newer=manifest.n_recent
        )
        return (
            entries
            if lookup_keys is None or not manifest.base
            else semi_join_with_pushdown(entries, lookup_keys, on)
        )

    def changes(self, after: int = 0) -> DataFrame:
        """Return the inserts, updates and deletes committed after a version, each with its ``version``.

        Without a change feed, a replace appears as inserts of all its rows.
        """
        latest = self._latest()
        change_dirs = (
            self._release(n + 1).changes
            for n in range(max(after, latest.cleared_in), latest.version)
        )
        changed_df = self._read(*change_dirs, written_in="bigint").filter(
            "change_type != 'unchanged'"
        )
        return changed_df.selectExpr(
            *self.spec.columns, "change_type", "written_in AS version"
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort rows for :meth:`replace`. Scans them twice, so skip it if they are in sort order."""
        sort_cols = self.spec.order or self.spec.key
        return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    def initialize(self, rows: DataFrame, notes: VersionMetadata) -> int | None:
        """Write the initial load. Returns the row count, or None if another job initialized the table first."""
        latest = self._latest()
        if latest.base:
            return None
        dir_name, metrics = self._write(
            rows.withColumn("change_type", F.lit("insert")), latest
        )
        try:
            self._commit(self._replacement(latest, dir_name, metrics["rows"], notes))
        except FileExistsError:
            return None
        return metrics["rows"]

    def replace(
        self,
        rows: DataFrame,
        notes: VersionMetadata | None = None,
        arranged: bool = False,
        **counters: str,
    ) -> Mapping[str, int]:
        """Replace the data, schema and metadata. Returns the total count as ``rows`` and one per named SQL condition.

        Set ``arranged`` if the rows still have the partitioning and sort order produced by :meth:`arrange`.
        """
        latest = self._latest()
        existing_df = (
            self._comparable_rows(latest)
            if self.spec.change_feed or self.has_change_feed
            else None
        )
        conditions = {"rows": "true", **counters}
        inserts = rows.withColumn("change_type", F.lit("insert"))
        if existing_df is None:
            dir_name, metrics = self._write(inserts, latest, **_counts(conditions))
        else:
            dir_name, metrics = self._compared(existing_df, inserts, latest, conditions)
        manifest = self._replacement(latest, dir_name, metrics["rows"], notes or {})
        if existing_df is None:
            manifest = manifest._replace(arranged=arranged)
        elif not self.is_adopted:
            manifest = manifest._replace(feed_start=latest.feed_start)
        self._commit(manifest)
        return metrics

    def merge(
        self, changes: DataFrame, notes: VersionMetadata | None = None, **counters: str
    ) -> Mapping[str, int]:
        """Commit a batch with at most one change per key, and return counts like :meth:`replace`.

        ``change_type`` is ``insert``, ``update``, ``delete``, or ``unchanged`` if only hidden columns differ. A deleted
        key keeps a tombstone, so late-arriving changes can be detected. A no-op merge creates no new version.
        """
        latest = self.ready_to_merge()._latest()
        sorted_df = changes.sortWithinPartitions(*self.spec.order or self.spec.key)
        dir_name, metrics = self._write(
            sorted_df,
            latest,
            **{name: f"count_if({sql})" for name, sql in counters.items()},
        )
        manifest = latest._replace(
            version=latest.version + 1,
            changes=dir_name,
            notes={**latest.notes, **(notes or {})},
        )
        if metrics["rows"]:
            self._commit(self._with_changes(manifest, metrics["rows"]))
        elif manifest.notes != latest.notes:
            self._commit(manifest)
        else:
            self._register(latest)
        return metrics

    def upsert(
        self, rows: DataFrame, notes: VersionMetadata | None = None
    ) -> Mapping[str, int]:
        """Insert new rows and update changed ones. The sort column values of a key must not change."""
        return self._merge_compared(rows, "change_type != 'unchanged'", notes)

    def insert_new(self, rows: DataFrame) -> Mapping[str, int]:
        """Insert the rows whose key does not exist yet. The sort column values of a key must not change."""
        return self._merge_compared(rows, "change_type = 'insert'", None)

    def ready_to_merge(self) -> "Table":
        """Raise if the table is adopted, since it may have duplicate keys and lacks the hidden columns."""
        if self.is_adopted:
            raise ValueError(
                f"{self.name} was not written by this library. Replace it once before merging into it."
            )
        return self

    def _values(self) -> list[str]:
        return [
            name
            for name in (*self.spec.columns, *self.spec.hidden)
            if name not in self.spec.key
        ]

    def _merge_compared(
        self, rows: DataFrame, change_filter: str, notes: VersionMetadata | None
    ) -> Mapping[str, int]:
        if not self.is_written:
            return self.merge(
                self.arrange(rows).withColumn("change_type", F.lit("insert")), notes
            )
        with Scratch(self._spark) as scratch:
            rows = scratch.materialize(rows)
            lookup_keys = rows.select(
                *dict.fromkeys([*self.spec.order, *self.spec.key])
            )
            existing_df = self.entries(lookup_keys, self.spec.key).filter(
                "change_type != 'delete'"
            )
            return self.merge(
                compare(
                    existing_df, rows, self.spec.key, self._values(), deletes=False
                ).filter(change_filter),
                notes,
            )

    def _compared(
        self,
        existing_df: DataFrame,
        inserts: DataFrame,
        latest: TableVersion,
        conditions: Mapping[str, str],
    ) -> tuple[str, Mapping[str, int]]:
        """Write the entries that replace ``existing_df``. Returns the new directory and the row count per condition.

        Rows whose key is definitely new are written once, in input order. Only the rest are read back and compared.
        """
        dir_name = uuid.uuid4().hex
        new_key_metrics = Observation()
        flagged_df = flag_unmatched(
            self._stamped(inserts, latest),
            existing_df.select(*self.spec.key),
            self.read().count(),
        ).observe(
            new_key_metrics,
            *(
                F.expr(sql).alias(name)
                for name, sql in _counts(conditions, among="_unmatched").items()
            ),
        )
        with Scratch(self._spark, self.spec.codec, parent=self.folder) as scratch:
            candidate_matches = scratch.materialize(
                flagged_df, FinishedRowsSink("_unmatched", f"{self.folder}/{dir_name}")
            )
            diff_df = compare(
                existing_df, candidate_matches, self.spec.key, self._values()
            ).drop("before")
            _, diff_metrics = self._write(
                self.arrange(diff_df), latest, dir_name, **_counts(conditions)
            )
        return dir_name, {
            name: new_key_metrics.get[name] + diff_metrics[name] for name in conditions
        }

    def _comparable_rows(self, latest: TableVersion) -> DataFrame | None:
        """Return the current rows, or None if nothing has been written or the schema does not match the spec."""
        if self.is_adopted:
            rows = self._spark.table(self.name)
            key_cols = list(self.spec.key)
            schema_matches = {**self.spec.columns, **self.spec.hidden}.items() <= set(
                rows.dtypes
            )
            return (
                rows.dropna(subset=key_cols).dropDuplicates(key_cols)
                if schema_matches
                else None
            )
        schema_matches = latest.base and (latest.columns, latest.hidden) == (
            self.spec.columns,
            self.spec.hidden,
        )
        return (
            self.entries().filter("change_type != 'delete'") if schema_matches else None
        )

    def _replacement(
        self, latest: TableVersion, dir_name: str, n_rows: int, notes: VersionMetadata
    ) -> TableVersion:
        manifest = self._blank(latest.version + 1)._replace(
            base=dir_name, changes=dir_name, allowance=n_rows, notes=notes
        )
        return manifest._replace(
            feed_start=manifest.version, cleared_in=latest.cleared_in
        )

    def _with_changes(self, manifest: TableVersion, n_rows: int) -> TableVersion:
        """Apply a merge's changes to the delta, or compact into a new base once ``allowance`` is exhausted."""
        if not manifest.base:
            return manifest._replace(base=manifest.changes, allowance=n_rows)
        if not manifest.recent:
            return manifest._replace(recent=manifest.changes, n_recent=n_rows)
        if manifest.allowance > 0:
            dir_name, metrics = self._write(
                self.arrange(self._overlaid(manifest.recent, manifest.changes)),
                manifest,
            )
            n_recent = metrics["rows"]
            return manifest._replace(
                recent=dir_name,
                n_recent=n_recent,
                allowance=manifest.allowance - n_recent,
            )
        compacted_df = self._overlaid(manifest.base, manifest.recent, manifest.changes)
        dir_name, metrics = self._write(self.arrange(compacted_df), manifest)
        return manifest._replace(
            base=dir_name, recent=None, n_recent=0, allowance=metrics["rows"]
        )

    def _overlaid(
        self, base_dir: str | None, *delta_dirs: str | None, n_newer: int = 0
    ) -> DataFrame:
        entries = self._read(base_dir)
        for delta_df in map(self._read, filter(None, delta_dirs)):
            entries = delta_df.unionByName(self._without(entries, delta_df, n_newer))
        return entries

    def _without(
        self, entries: DataFrame, delta_df: DataFrame, n_newer: int
    ) -> DataFrame:
        """Anti-join the entries with ``delta_df`` on the key. For a large delta, shuffle only candidate matches."""
        key_cols = list(self.spec.key)
        if n_newer <= _FEW_RECENT:
            return entries.join(delta_df, key_cols, "left_anti")
        flagged_df = flag_unmatched(entries, delta_df.select(*key_cols), n_newer)
        candidate_matches = flagged_df.filter("NOT _unmatched")
        unmatched_df = flagged_df.filter("_unmatched")
        return (
            candidate_matches.join(delta_df, key_cols, "left_anti")
            .unionByName(unmatched_df)
            .drop("_unmatched")
        )

    def _visible(self, entries: DataFrame) -> DataFrame:
        return entries.filter("change_type != 'delete'").selectExpr(*self.spec.columns)

    def _read(self, *dir_names: str | None, **extra_columns: str) -> DataFrame:
        paths = [f"{self.folder}/{dir_name}" for dir_name in dir_names if dir_name]
        columns = {**self._stored, **extra_columns}
        return (
            self._spark.read.schema(to_ddl(columns)).parquet(*paths)
            if paths
            else self._spark.sql(_empty_table_sql(columns))
        )

    def _stamped(self, entries: DataFrame, latest: TableVersion) -> DataFrame:
        return conform(entries, self._stored).selectExpr(
            "*", f"{latest.version + 1}L AS written_in"
        )

    def _write(
        self,
        entries: DataFrame,
        latest: TableVersion,
        append_dir: str | None = None,
        /,
        **aggregates: str,
    ) -> tuple[str, Mapping[str, int]]:
        """Write entries to a new directory, or append them to ``append_dir``, this write's uncommitted directory."""
        dir_name = append_dir or uuid.uuid4().hex
        versioned_df = self._stamped(entries, latest)
        options = {"mode": "append"} if append_dir else None
        return dir_name, write_with_metrics(
            versioned_df,
            f"{self.folder}/{dir_name}",
            self.spec.codec,
            options,
            **aggregates,
        )

    def _commit(self, manifest: TableVersion) -> None:
        if not write_text_atomically(
            self._spark,
            self._release_file(manifest.version),
            json.dumps(manifest._asdict()),
        ):
            raise FileExistsError(
                f"Another job has published version {manifest.version} of {self.name}."
            )
        self._register(manifest)

    def _register(self, manifest: TableVersion) -> None:
        """Point the catalog view at a version, unless it is already up to date."""
        version_id = f"{self.folder}@{manifest.version}"
        properties = self._properties()
        change_feed = (
            "true"
            if self.spec.change_feed
            else (properties or {}).get("change_feed", "false")
        )
        if properties is None:
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.store.schema} LOCATION {quoted(self.store.managed)}"
            )
        elif "dockcast_release" not in properties:
            backup_name_parts = [
                *self._spark.catalog.getTable(self.name).namespace,
                f"{self.spec.name}_adopted_{manifest.version}",
            ]
            self._spark.sql(
                f"ALTER {self._kind()} {self.name} RENAME TO `{'`.`'.join(backup_name_parts)}`"
            )
        elif (properties["dockcast_release"], properties["change_feed"]) == (
            version_id,
            change_feed,
        ):
            return
        self._spark.sql(f"""CREATE OR REPLACE VIEW {self.name}
                TBLPROPERTIES ('dockcast_release' = {quoted(version_id)}, 'change_feed' = '{change_feed}')
                AS {self._view(manifest)}""")

    def _view(self, manifest: TableVersion) -> str:
        if not manifest.base:
            return _empty_table_sql(manifest.columns)
        base, delta = (
            f"parquet.`{self.folder}/{dir_name}`"
            for dir_name in (manifest.base, manifest.recent)
        )
        key_cols = ", ".join(self.spec.key)
        columns = ", ".join(manifest.columns)
        sources = (
            [f"{base} ANTI JOIN {delta} USING ({key_cols})", delta]
            if manifest.recent
            else [base]
        )
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {source} WHERE change_type != 'delete'"
            for source in sources
        )

    def _properties(self) -> dict[str, str] | None:
        if not self._spark.catalog.tableExists(self.name):
            return None
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _kind(self) -> str:
        return (
            "VIEW"
            if self._spark.catalog.getTable(self.name).tableType == "VIEW"
            else "TABLE"
        )

    def _latest(self) -> TableVersion:
        version = self.version
        return self._release(version) if version else self._blank(0)

    def _blank(self, version: int) -> TableVersion:
        return TableVersion(version, self.spec.columns, self.spec.hidden, notes={})

    def _release(self, version: int) -> TableVersion:
        return TableVersion(
            **json.loads(read_text(self._spark, self._release_file(version)))
        )

    def _release_file(self, version: int) -> str:
        return f"{self.folder}/_releases/{version}/release.json"


def _counts(
    conditions: Mapping[str, str], among: str = "change_type != 'delete'"
) -> dict[str, str]:
    return {name: f"count_if({among} AND ({sql}))" for name, sql in conditions.items()}


def _empty_table_sql(columns: Columns) -> str:
    return f"SELECT {', '.join(f'cast(NULL AS {data_type}) AS {name}' for name, data_type in columns.items())} WHERE false"
