from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from dockcast.session import FinishedRowsSink, Scratch, materialize, get_scratch_dir
from dockcast.sources.files import exists


def session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_mode_uses_configured_checkpoint_dir():
    assert (
        get_scratch_dir(session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session("yarn", {}))


def test_local_mode_reuses_temp_dir():
    local_session = session("local[2]", {})
    assert get_scratch_dir(local_session) == get_scratch_dir(local_session)


def test_materialize_writes_to_scratch_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_scratch_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_deletes_only_its_own_files(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.materialize(spark.range(3))
        files = temp_df.inputFiles()
        retained_df = materialize(temp_df)
    assert files and not any(exists(spark, file) for file in files)
    assert retained_df.count() == 3


def test_finished_rows_are_written_to_sink_and_survive_scratch_cleanup(spark, tmp_path):
    sink = FinishedRowsSink("even", f"{tmp_path}/even")
    with Scratch(spark, parent=str(tmp_path)) as scratch:
        remaining_df = scratch.materialize(
            spark.range(6, numPartitions=1).selectExpr("id", "id % 2 = 0 AS even"), sink
        )
        assert remaining_df.collect() == [(1, False), (3, False), (5, False)]
    assert [folder.name for folder in tmp_path.iterdir()] == ["even"]
    assert spark.read.parquet(sink.folder).collect() == [(0,), (2,), (4,)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_overlapping_scratch_contexts_restore_spark_conf(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with ExitStack() as stack:
        with Scratch(spark) as first_scratch:
            stack.enter_context(Scratch(spark)).materialize(
                first_scratch.materialize(spark.range(3).distinct())
            )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
        == "false"
    )
