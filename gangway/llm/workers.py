"""Helpers for running this package's NumPy code on executors, in size-limited batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gangway.llm.arrays import counts_to_offsets
from gangway.storage import resolve_hadoop_path, new_scratch_path

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20

# Per-row overhead counted towards the block size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 16

_contexts_with_package = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size, unless the session already sets a limit.

    A task keeps copies of each batch off-heap and in its Python worker, where Spark can neither track nor spill them.
    At Spark's default of 64 MB, they would exhaust the memory overhead of a small executor.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors via a zip archive in shared storage. Runs once per SparkContext."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    # If the package is not a directory, it was imported from an archive that spark-submit has already shipped.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        file_system, archive_path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'code')}.zip"
        )
        stream = file_system.create(archive_path)
        try:
            stream.write(archive.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(archive_path).toString())
    _contexts_with_package.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused memory held by the Arrow and system allocators, so that reused workers do not keep growing."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with at most ``max_bytes`` bytes of ``text``. An oversized text gets its own block.

    Blocks can span input batches, so the output is independent of the input batch boundaries.
    """
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = counts_to_offsets(_lengths(batch["text"]) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = max(
                _find_slice_end(offsets, start, remaining_bytes),
                start if buffered else start + 1,
            )
            buffered.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if stop < len(batch):
                yield _concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
        release_memory()
    if buffered:
        yield _concat_batches(buffered)
        release_memory()


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices covering at most ``max_bytes`` bytes of ``texts`` each. An oversized text gets its own slice."""
    offsets = counts_to_offsets(_lengths(texts))
    start = 0
    while start < len(texts):
        stop = max(_find_slice_end(offsets, start, max_bytes), start + 1)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: str | Column,
) -> Column:
    """Apply ``function`` as an Arrow UDF to size-limited slices of ``columns``. The first column must contain text."""
    prepare_workers(spark)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                function(*(array[rows] for array in arrays))
                for rows in iter_text_slices(arrays[0])
            ]
        )
        release_memory()
        return result

    return arrow_udf(apply_in_slices, result_type)(*columns)


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _find_slice_end(offsets: np.ndarray, start: int, max_bytes: int) -> int:
    """Return the exclusive end index of the longest slice from ``start`` that fits in ``max_bytes`` bytes."""
    return int(offsets.searchsorted(offsets[start] + max_bytes, side="right")) - 1


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined
