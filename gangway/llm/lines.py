"""Extract language-independent features for each line in a batch of texts, and for its neighbouring lines."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import GOLDEN, Words, hash_spans, parent_indices

# Byte categories. Unlisted bytes (symbols and control codes) fall into one extra, final category.
_BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:'\"-()",
    "outcry": b"!?",
}
_KIND_COUNT = len(_BYTE_KINDS) + 1
_KIND_OF_BYTE = np.full(256, len(_BYTE_KINDS), np.uint8)
for _kind, _members in enumerate(_BYTE_KINDS.values()):
    _KIND_OF_BYTE[list(_members)] = _kind

FEATURE_COUNT = 2 * _KIND_COUNT + 9


class LineFeatures(NamedTuple):
    """The line count of each text (at least one), and the non-whitespace byte count and features of each line."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute ``FEATURE_COUNT`` features per line. A null text counts as one empty line."""
    words = Words.of(texts)
    ends = np.flatnonzero(words.data == ord("\n"))
    line_counts = np.diff(ends.searchsorted(words.text_offsets))
    return LineFeatures(
        line_counts,
        *_compute_line_features(
            words, np.append(0, ends[:-1] + 1), ends, parent_indices(line_counts)
        ),
    )


def add_neighbour_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next line to each line, within sequences of ``line_counts`` lines.

    At a sequence boundary, the line's own features replace those of the missing neighbour and a boundary flag is set.
    """
    sequence_indices = parent_indices(line_counts)
    line_indices = np.arange(len(features))
    is_first = np.diff(sequence_indices, prepend=-1) > 0
    is_last = np.diff(sequence_indices, append=len(line_counts)) > 0
    previous_features = features[line_indices - ~is_first]
    next_features = features[line_indices + ~is_last]
    return np.column_stack(
        [
            features,
            previous_features,
            next_features,
            is_first,
            is_last,
            is_first & is_last,
        ]
    )


def _compute_line_features(
    words: Words, starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = ends - starts + 1
    bin_indices = (
        np.repeat(np.arange(len(ends)) * _KIND_COUNT, sizes) + _KIND_OF_BYTE[words.data]
    )
    kind_counts = np.bincount(bin_indices, minlength=len(ends) * _KIND_COUNT).reshape(
        -1, _KIND_COUNT
    )
    kind_fractions = kind_counts / sizes[:, None]
    lengths = sizes - kind_counts[:, _KIND_OF_BYTE[ord(" ")]]

    word_counts = np.diff(words.starts.searchsorted(ends), prepend=0)
    line_indices = parent_indices(word_counts)
    hashes = words.hashes()
    inverse_word_counts = 1 / np.maximum(word_counts, 1)
    previous_hashes = np.where(
        np.diff(line_indices, prepend=-1) > 0, np.uint64(0), np.roll(hashes, 1)
    )
    line_hashes = hash_spans(words.data, starts, ends) + row_indices.view(np.uint64)
    _, group_ids, group_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    columns = [
        kind_fractions,
        np.sqrt(kind_fractions),
        np.log1p(lengths),
        inverse_word_counts,
        np.log1p(lengths * inverse_word_counts),
        np.bincount(line_indices, hashes == previous_hashes, len(ends))
        * inverse_word_counts,
        _count_duplicates_per_line(hashes, line_indices, len(ends))
        * inverse_word_counts,
        _count_duplicates_per_line(
            hashes + previous_hashes * GOLDEN, line_indices, len(ends)
        )
        * inverse_word_counts,
        1 - 1 / group_counts[group_ids],
        np.isin(words.data[starts], list(_BYTE_KINDS["upper"])),
        np.isin(words.data[ends - 1], list(b".!?")),
    ]
    return lengths, np.column_stack(columns).astype(np.float32)


def _count_duplicates_per_line(
    hashes: np.ndarray, line_indices: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the hashes in each line that duplicate an earlier hash in the same line."""
    keys = np.sort(line_indices << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_lines)
