"""NumPy helpers for text batches: byte buffers, word tokenization, and 64-bit hashes of words and n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator (all odd).
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def flatten_bytes(
    values: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each string and return the flat byte buffer and offsets. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        binary = pc.binary_join_element_wise(
            binary, pa.scalar(b"", binary.type), pa.scalar(terminator, binary.type)
        )
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at the given offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Build an Arrow list array of ``row_count`` rows, grouping values by their ascending ``row_indices``."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(row_count + 1)).astype(np.int32), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    hashes = (
        mix64(leading_bytes(data, starts, lengths)) + lengths.view(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, extra_block_counts)
    offset = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        mix64(leading_bytes(data, starts[span] + offset, lengths[span] - offset))
        + offset.view(np.uint64) * GOLDEN
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks), counts_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window ``values[start:end]``: a polynomial in an odd ``base``, modulo 2**64.

    Uses prefix sums instead of rolling updates, so each window takes constant time regardless of its length.
    """
    powers = np.full(len(values), base, np.uint64).cumprod()
    inverse_powers = np.full(len(values), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


class Words(NamedTuple):
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the newline-terminated texts, which start at ``text_offsets``. The words of text ``i`` start at
    index ``word_offsets[i]``, and word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> Words:
        """Tokenize the texts, lowercasing ASCII letters if ``lower_case`` is set."""
        data, text_offsets = flatten_bytes(texts, b"\n")
        if lower_case:
            data = data + (data - ord("A") < 26) * np.uint8(32)
        is_whitespace = (data == ord(" ")) | (data - ord("\t") < 5)
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, text_offsets, starts.searchsorted(text_offsets), starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)
