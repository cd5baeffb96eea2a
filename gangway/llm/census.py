"""Count every word window in a corpus and find the windows of each document that occur more than once.

A corpus has about as many windows as words, so they are shuffled in packed rows instead of one row per window:

1. Each task splits its documents into *blocks*, pre-aggregates identical windows within a block, and hash-partitions
   them into *buckets*. Even a very frequent window is sent only once per block, which prevents bucket skew.
2. Spark groups the rows by bucket. Each bucket sums the counts and emits results for the repeated windows.
3. Spark groups the results by block, recombining them with the block's document metadata. No text is shuffled.

The more buckets a corpus needs, the fewer windows are packed into each row. Larger blocks compensate for this, but
take about twenty times their size in Python worker memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, octet_length

from gangway.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    parent_indices,
)
from gangway.llm.frames import select_keyed_texts
from gangway.llm.varints import pack, unpack
from gangway.llm.workers import prepare_workers, release_memory, iter_text_blocks

# Target bytes of input text per block, and per bucket.
BLOCK_BYTES = 4 * 2**20

_BUCKETED_SCHEMA = "bucket bigint, block bigint, keys binary, entries binary, documents binary, merged binary"
_COUNTED_SCHEMA = "block bigint, answers binary, documents binary, merged binary"


class Windows(NamedTuple):
    """The windows of a block in document order, with ``counts[i]`` windows for row ``i`` of ``documents``.

    ``hashes`` identify windows within a bucket, and ``routes`` are independent hashes that select the bucket. The
    collision probability therefore depends on the bucket size rather than the corpus size.
    """

    documents: pa.RecordBatch
    counts: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


class Repeats(NamedTuple):
    """The repeated windows of a block, ordered by document ``row`` and ``position`` within the document.

    ``total`` is the window's count across the corpus, and ``first_id`` is the smallest id of a document containing it.
    """

    row: np.ndarray
    position: np.ndarray
    total: np.ndarray
    first_id: np.ndarray


def count_windows(
    documents: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], Windows],
    build_result: Callable[[pa.RecordBatch, Repeats], pa.Table],
    schema: str,
    key_type: type = np.uint64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count windows across all documents and return the output of ``build_result`` for each block, as ``schema``.

    ``extract_windows`` receives a block's ``doc`` and ``text``. ``build_result`` receives the documents it returned,
    plus their ``n_windows``. A narrower ``key_type`` reduces shuffle size at the cost of occasional hash collisions.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / block_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_text_blocks(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield _partition_block(
                block_id, extract_windows(block), num_buckets, key_type
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        release_memory()
        return _count_bucket(bucket, key_type)

    def finalise_block(block: pa.Table) -> pa.Table:
        return build_result(*_reassemble_block(block))

    # Sorting puts a block's smallest ids first and keeps block boundaries deterministic across task retries.
    bucketed = (
        select_keyed_texts(documents)
        .sortWithinPartitions(asc_nulls_last("doc.doc_id"), "doc")
        .mapInArrow(partition_windows, _BUCKETED_SCHEMA)
    )
    return (
        bucketed.groupBy("bucket")
        .applyInArrow(aggregate_bucket, _COUNTED_SCHEMA)
        .groupBy("block")
        .applyInArrow(finalise_block, schema)
    )


def _partition_block(
    block_id: int, windows: Windows, num_buckets: int, key_type: type
) -> pa.RecordBatch:
    """Return one row per non-empty bucket, plus a final pass-through row with the block's document metadata."""
    first_positions = _first_occurrence_indices(windows.hashes)
    is_first = first_positions == np.arange(len(first_positions))
    positions = np.flatnonzero(is_first)
    duplicate_positions = np.flatnonzero(~is_first)

    bucket_ids = (windows.routes[positions] % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    positions = positions[bucket_order]
    bucket_ids = bucket_ids[bucket_order]
    doc_ids = (
        windows.documents["doc"]
        .field("doc_id")
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()
    )
    entries = np.column_stack(
        [
            positions,
            np.repeat(doc_ids, windows.counts)[positions],
            np.bincount(first_positions)[positions],
        ]
    )
    keys = windows.hashes[positions].astype(key_type)
    starts = _run_starts(bucket_ids)
    offsets = np.append(starts, [len(bucket_ids), len(bucket_ids)])

    metadata = _serialise_batch(
        windows.documents.append_column("n_windows", pa.array(windows.counts))
    )
    is_last = np.arange(len(offsets)) == len(offsets) - 1
    return pa.record_batch(
        {
            "bucket": np.append(
                bucket_ids[starts], mix64(np.array([block_id], np.uint64)) % num_buckets
            ).astype(np.int64),
            "block": np.full(len(starts) + 1, block_id),
            "keys": binary_array(keys, offsets),
            "entries": pack(entries, offsets),
            "documents": binary_array(
                np.frombuffer(metadata, np.uint8), is_last * metadata.size
            ),
            "merged": pack(
                np.column_stack(
                    [duplicate_positions, first_positions[duplicate_positions]]
                ),
                is_last * len(duplicate_positions),
            ),
        }
    )


def _count_bucket(rows: pa.Table, key_type: type) -> pa.Table:
    entries, entry_offsets = unpack(rows["entries"].combine_chunks(), 3)
    positions, doc_ids, counts = entries.T
    order, starts, group_ids = _group_equal(
        flatten_bytes(rows["keys"].combine_chunks())[0].view(key_type)
    )
    totals = np.add.reduceat(counts[order], starts)
    first_ids = np.minimum.reduceat(doc_ids[order], starts)

    repeated = np.flatnonzero((totals > 1)[group_ids])
    repeat_stats = np.column_stack(
        [
            positions[repeated],
            totals[group_ids[repeated]],
            first_ids[group_ids[repeated]],
        ]
    )
    result = rows.select(["block", "documents", "merged"])
    result = result.add_column(
        1, "answers", pack(repeat_stats, repeated.searchsorted(entry_offsets))
    )
    return result.filter(
        pc.or_(
            pc.not_equal(result["answers"], b""), pc.not_equal(result["documents"], b"")
        )
    )


def _reassemble_block(rows: pa.Table) -> tuple[pa.RecordBatch, Repeats]:
    documents = pa.ipc.open_stream(
        flatten_bytes(rows["documents"].combine_chunks())[0].tobytes()
    ).read_next_batch()
    duplicate_positions, first_positions = unpack(rows["merged"].combine_chunks(), 2)[
        0
    ].T
    positions, totals, first_ids = unpack(rows["answers"].combine_chunks(), 3)[0].T

    offsets = counts_to_offsets(documents["n_windows"].to_numpy())
    stats_lookup = np.full(offsets[-1], -1)
    stats_lookup[positions] = np.arange(len(positions))
    stats_lookup[duplicate_positions] = stats_lookup[first_positions]
    repeated = np.flatnonzero(stats_lookup >= 0)
    row_indices = offsets.searchsorted(repeated, side="right") - 1
    stats_indices = stats_lookup[repeated]
    return documents, Repeats(
        row_indices,
        repeated - offsets[row_indices],
        totals[stats_indices],
        first_ids[stats_indices],
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order, starts, group_ids = _group_equal(values)
    return np.minimum.reduceat(order, starts)[group_ids]


def _group_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal values and return the sort order, each group's start in that order, and each value's group id."""
    order = np.argsort(values)
    starts = _run_starts(values[order])
    group_ids = np.empty_like(order)
    group_ids[order] = parent_indices(np.diff(starts, append=len(values)))
    return order, starts, group_ids


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _serialise_batch(batch: pa.RecordBatch) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return stream.getvalue()
