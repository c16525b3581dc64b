"""Spark session configuration and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockcast.sources.files import exists, resolve_hadoop_path, move

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_BYTES_KEY = "parquet.block.size"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("dockcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder for intermediate results: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/dockcast/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def write_with_metrics(
    df: DataFrame,
    path: str,
    codec: str | None = None,
    options: Mapping | None = None,
    /,
    **aggregates: str,
) -> dict[str, Any]:
    """Write ``df`` to a new directory and evaluate SQL aggregates over its rows in the same pass.

    The returned metrics always include the row count as ``rows``. ``codec`` defaults to the session's compression.
    ``options`` are passed to the DataFrameWriter.
    """
    observation = Observation()
    metric_columns = [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(*)", **aggregates}.items()
    ]
    options = {**(options or {}), **({"compression": codec} if codec else {})}
    df.observe(observation, *metric_columns).write.save(path, "parquet", **options)
    return observation.get


def materialize_measured(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the metrics from :func:`write_with_metrics`."""
    path = new_scratch_path(df.sparkSession, "step")
    metrics = write_with_metrics(df, path, **aggregates)
    return df.sparkSession.read.schema(df.schema).parquet(path), metrics


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the scratch directory and read it back, so it is computed only once.

    The copy survives executor loss, gives Spark accurate size statistics for broadcast
    decisions, and allows column pruning in downstream reads.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class FinishedRowsSink(NamedTuple):
    """A sink for fully processed rows. Rows whose ``flag`` column is true go to the new directory ``folder``."""

    flag: str
    folder: str


class Scratch:
    """A context manager that stores intermediate results in a temporary directory and deletes it on exit.

    The directory is created under ``parent``, which defaults to the shared scratch directory.

    A step's shuffle files are no longer needed once its result is written, so Spark is configured to delete them
    when the step ends instead of waiting for garbage collection.
    """

    def __init__(
        self, spark: SparkSession, codec: str | None = None, parent: str | None = None
    ):
        self._spark = spark
        self._codec = codec
        self._folder = (
            f"{parent}/scratch-{uuid.uuid4().hex}"
            if parent
            else new_scratch_path(spark, "scratch")
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def materialize(
        self, df: DataFrame, sink: FinishedRowsSink | None = None
    ) -> DataFrame:
        """Like :func:`materialize`, but write to this context's directory.

        Finished rows are routed to ``sink`` in the same pass. They are excluded from the result and persist after the
        context exits. The sink's directory must be on the same file system as this context's.
        """
        return self.materialize_measured(df, sink)[0]

    def materialize_measured(
        self, df: DataFrame, sink: FinishedRowsSink | None = None, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`materialize`, but also return the metrics from :func:`write_with_metrics` for all input rows."""
        path = f"{self._folder}/step-{uuid.uuid4().hex}"
        conf = df.sparkSession.conf
        overrides = {_SHUFFLE_CLEANUP_KEY: "true"}
        options = {}
        if sink:
            # Each task writes two files at once, each with half the buffer. Reaching the writer limit triggers a sort.
            overrides[_MAX_FILE_WRITERS_KEY] = "3"
            options = {
                "partitionBy": sink.flag,
                _ROW_GROUP_BYTES_KEY: _row_group_bytes(df.sparkSession) // 2,
            }
        original_settings = {key: conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                conf.set(key, value)
            metrics = write_with_metrics(df, path, self._codec, options, **aggregates)
        finally:
            for key, value in original_settings.items():
                conf.set(key, value)
        if sink and exists(
            self._spark, finished_partition := f"{path}/{sink.flag}=true"
        ):
            move(self._spark, finished_partition, sink.folder)
        return self._spark.read.schema(df.schema).parquet(path), metrics


def _row_group_bytes(spark: SparkSession) -> int:
    """Return the Parquet row group size, which is the number of bytes a task buffers per open file."""
    default = spark._jsc.hadoopConfiguration().get(
        _ROW_GROUP_BYTES_KEY, str(128 * 2**20)
    )
    return int(spark.conf.get(_ROW_GROUP_BYTES_KEY, default))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions. Unlike the core count, it is known before executors start."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, preserving its partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()
