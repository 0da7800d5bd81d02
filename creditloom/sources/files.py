"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing
from itertools import takewhile
from typing import Any

from pyspark.sql import SparkSession

# Spark ignores files that start with an underscore, so the marker can be stored in a table's directory.
_COMPLETION_MARKER = "_finished.json"
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of a directory's direct children, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. The target must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}.")


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the file count, size and modification time, used to detect overwrites of and appends to a table."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def get_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each data file in a table, keyed by full path."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "length", "unix_millis(modificationTime)")
    )
    return {file: stats for file, *stats in files_df.collect()}


def as_pattern(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _WILDCARD.sub(r"\\\g<0>", path)


def depth(spark: SparkSession, pattern: str) -> int:
    """Count the path segments from the file system root, stopping before the first one with a wildcard."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    segments = fs.makeQualified(hadoop_path).toUri().getPath().split("/")
    return sum(
        1
        for segment in takewhile(
            lambda segment: not _WILDCARD.search(segment), segments
        )
        if segment
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_completion_marker(
    spark: SparkSession, directory: str, metadata: dict[str, Any] | None = None
) -> None:
    """Mark a directory as complete. Call this only after all of its contents have been written."""
    write_json(spark, f"{directory}/{_COMPLETION_MARKER}", metadata or {})


def read_completion_marker(
    spark: SparkSession, directory: str
) -> dict[str, Any] | None:
    """Return the metadata saved by ``write_completion_marker``, or None if the marker is missing or incomplete."""
    marker_path = f"{directory}/{_COMPLETION_MARKER}"
    try:
        return read_json(spark, marker_path) if exists(spark, marker_path) else None
    except json.JSONDecodeError:
        return None
