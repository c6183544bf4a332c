"""Binary files in the cluster's shared storage, written and read inside tasks.

Each task writes a file of its own name and returns it as a row. Only the rows of
successful attempts reach the caller, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create(path: str):
    """A stream that writes a new file, with its folder made where it is missing."""
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)


def open_stream(path: str):
    """A buffered stream over a file, read from its start."""
    system, inner = _located(path)
    return system.open_input_stream(inner, buffer_size=1 << 20)


def open_file(path: str):
    """A file that can be read from any place."""
    system, inner = _located(path)
    return system.open_input_file(inner)


def attempt_path(folder: str, part: int, suffix: str) -> str:
    """A file name that no other attempt of the same task uses."""
    return f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def read_files(
    spark: SparkSession,
    paths: list[str],
    read: Callable[[int, str], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """One task for each file; ``read(number, path)`` yields its rows in bounded batches."""
    if not paths:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield from read(number, paths[number])

    return spark.range(0, len(paths), 1, len(paths)).mapInArrow(run, schema)
