"""Direct file I/O from Spark tasks, for any URI supported by Arrow's file systems."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from dockcast.llm.words import slice_by_size
from dockcast.sources.files import resolve_hadoop_path


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location to the qualified URI Spark would use. Arrow treats bare paths as local, even on a cluster."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def create_output_folder(folder: str) -> None:
    """Create an output folder. If it exists and is not empty, raise ``FileExistsError`` without modifying it."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty.")
    filesystem.create_dir(path)


@contextmanager
def create(file: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing and move it to its final path only on success, so that tasks can safely be retried.

    Data is written to a hidden temporary file, which is deleted if the write fails.
    """
    filesystem, path = fs.FileSystem.from_uri(file)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def open_file(file: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(file)
    return filesystem.open_input_file(path)


def read_ranges(
    folder: str, entries: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batches of index entries (``file, offset, length``) along with the bytes they reference.

    Contiguous byte ranges in the same file are coalesced into one read per batch.
    """
    if not len(entries):
        return
    file_ids = entries["file"].dictionary_encode().indices.to_numpy()
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    ends = offsets + lengths
    boundaries = (
        np.flatnonzero((file_ids[1:] != file_ids[:-1]) | (offsets[1:] != ends[:-1])) + 1
    )
    for run_start, run_end in pairwise([0, *boundaries.tolist(), len(entries)]):
        with open_file(f"{folder}/{entries['file'][run_start].as_py()}") as stream:
            for span in slice_by_size(lengths[run_start:run_end], 2**20):
                rows = slice(run_start + span.start, run_start + span.stop)
                base = int(offsets[rows.start])
                data = stream.read_at(int(ends[rows.stop - 1]) - base, base)
                yield entries[rows], [
                    data[start:end]
                    for start, end in zip(offsets[rows] - base, ends[rows] - base)
                ]
