"""Commit markers for detecting incomplete or corrupt outputs.

Outputs that span several directories, such as train/test splits or a model, are committed with a marker: a small JSON
file, written last, that records their file counts and sizes. An output is complete only while it matches its marker.
This detects interrupted writes, missing files and stale parts from other runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from gangway.storage import resolve_hadoop_path

COMMIT_MARKER_FILE = "_receipt.json"

# Hadoop raises these for missing or truncated files. Other failures may be transient and are propagated.
_MISSING_OR_CORRUPT_EXCEPTIONS = (
    "FileNotFoundException",
    "EOFException",
    "ChecksumException",
)


@contextmanager
def receipted(
    spark: SparkSession, folder: str, parts: Iterable[str], **details: object
) -> Iterator[None]:
    """Invalidate the commit marker while the block rewrites the ``parts`` subdirectories, then commit on success."""
    _write_json(spark, f"{folder}/{COMMIT_MARKER_FILE}", {})
    yield
    _write_json(
        spark,
        f"{folder}/{COMMIT_MARKER_FILE}",
        {"parts": _get_output_sizes(spark, folder, parts), **details},
    )


def read_commit_marker(spark: SparkSession, folder: str) -> dict | None:
    """Return the commit marker, including its metadata, or None if the output is incomplete."""
    marker = _read_json(spark, f"{folder}/{COMMIT_MARKER_FILE}")
    parts = marker.get("parts")
    return (
        marker if parts and parts == _get_output_sizes(spark, folder, parts) else None
    )


def _get_output_sizes(
    spark: SparkSession, folder: str, parts: Iterable[str]
) -> dict[str, dict[str, int]]:
    sizes = {}
    for part in parts:
        file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{part}")
        if file_system.exists(hadoop_path):
            summary = file_system.getContentSummary(hadoop_path)
            sizes[part] = {
                "files": summary.getFileCount(),
                "bytes": summary.getLength(),
            }
    return sizes


def _read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return {}
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            in _MISSING_OR_CORRUPT_EXCEPTIONS
        ):
            return {}
        raise


def _write_json(spark: SparkSession, path: str, content: dict) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content, indent=2).encode())
