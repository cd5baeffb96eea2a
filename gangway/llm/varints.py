"""Vectorized delta and zigzag varint encoding. Slowly changing integer sequences take about one byte per value."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import binary_array, flatten_bytes, counts_to_offsets
from gangway.llm.workers import iter_text_slices

_DIGIT_BITS = 7
_CONTINUATION_BIT = 1 << _DIGIT_BITS

# Approximate number of values per chunk. Bounds memory use, as intermediate arrays are several times the input size.
_NUMBERS_PER_PASS = 2**17


def pack(records: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode the rows of ``records`` between each pair of consecutive ``row_offsets`` as one binary value.

    Each integer is stored as a delta from the previous row, zigzag-encoded (sign in the lowest bit), in 7-bit groups.
    """
    chunk_starts = np.unique(
        row_offsets[:-1] * records.shape[1] // _NUMBERS_PER_PASS, return_index=True
    )[1]
    chunk_offsets = (
        row_offsets[first : last + 1]
        for first, last in pairwise([*chunk_starts, len(row_offsets) - 1])
    )
    return pa.concat_arrays(
        [
            _pack(records[offsets[0] : offsets[-1]], offsets - offsets[0])
            for offsets in chunk_offsets
        ]
    )


def unpack(binaries: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``binaries`` into records of ``width`` integers. Return the records and each binary's row offset."""
    records, counts = zip(
        *(
            _unpack(binaries[rows], width)
            for rows in iter_text_slices(binaries, _NUMBERS_PER_PASS)
        )
    )
    return np.vstack(records), counts_to_offsets(np.concatenate(counts))


def _pack(records: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    deltas = np.diff(records, axis=0, prepend=0)
    first_rows = row_offsets[row_offsets < len(records)]
    deltas[first_rows] = records[first_rows]
    zigzag = (deltas << 1 ^ deltas >> 63).view(np.uint64).ravel()

    continuations = []
    indices = np.arange(len(zigzag))
    remaining = zigzag
    lengths = np.ones(len(zigzag), np.uint8)
    while len(overflow := np.flatnonzero(remaining >= _CONTINUATION_BIT)):
        indices = indices[overflow]
        remaining = remaining[overflow] >> _DIGIT_BITS
        lengths[indices] += 1
        continuations.append((indices, remaining))
    byte_offsets = counts_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[:-1]] = zigzag.astype(np.uint8) % _CONTINUATION_BIT
    for byte_index, (indices, remaining) in enumerate(continuations, start=1):
        data[byte_offsets[indices] + byte_index] = (
            remaining.astype(np.uint8) | _CONTINUATION_BIT
        )
    return binary_array(data, byte_offsets[row_offsets * records.shape[1]])


def _unpack(binaries: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(binaries)
    is_continuation = np.append(data >= _CONTINUATION_BIT, False)
    starts = np.flatnonzero(~is_continuation[:-1])
    zigzag = data[starts].astype(np.uint64)
    indices = np.flatnonzero(is_continuation[starts + 1])
    byte_index = 1
    while len(indices):
        zigzag[indices] |= (
            data[starts[indices] + byte_index] % _CONTINUATION_BIT
        ).astype(np.uint64) << _DIGIT_BITS * byte_index
        indices = indices[is_continuation[starts[indices] + byte_index + 1]]
        byte_index = byte_index + 1

    deltas = ((zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)).reshape(
        -1, width
    )
    prefix_sums = np.vstack([np.zeros(width, np.int64), deltas]).cumsum(axis=0)
    row_offsets = starts.searchsorted(byte_offsets) // width
    return prefix_sums[1:] - np.repeat(
        prefix_sums[row_offsets[:-1]], np.diff(row_offsets), axis=0
    ), np.diff(row_offsets)
