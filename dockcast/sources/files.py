"""Helpers for directories and small text files on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Return the contents of a text file."""
    fs, path = resolve_hadoop_path(spark, file_path)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, file_path: str, text: str) -> bool:
    """Atomically create a file and its parent directory. Return False if another writer created the directory first.

    Renames the directory rather than the file, because on a local file system a file rename can overwrite its target.
    """
    parent_dir, file_name = posixpath.split(file_path)
    staging_dir = f"{posixpath.dirname(parent_dir)}/_draft-{uuid.uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, f"{staging_dir}/{file_name}")
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.rename(path.getParent(), resolve_hadoop_path(spark, parent_dir)[1])
    return read_text(spark, file_path) == text


def move(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Move a directory within the same file system. The target must not exist."""
    fs, path = resolve_hadoop_path(spark, source_dir)
    if exists(spark, target_dir) or not fs.rename(
        path, resolve_hadoop_path(spark, target_dir)[1]
    ):
        raise OSError(f"Could not move {source_dir} to {target_dir}.")


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
