"""Exact substring deduplication across documents, using Rabin-Karp hashes of sliding word windows.

Text is split on ASCII whitespace, and words are compared without normalization. A window is a *duplicate* if the same
words also occur in a document with a smaller ``doc_id``. The earliest document therefore keeps all its occurrences of a
passage, and rows with equal ids are not deduplicated against each other. Documents with a null id are excluded from
matching and left unchanged. Duplicates are detected on the original input, never on the text left after removal.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from gangway.llm.arrays import (
    MIX_1,
    Words,
    binary_array,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    struct_array,
)
from gangway.llm.census import BLOCK_BYTES, Repeats, Windows, count_windows
from gangway.llm.frames import KEY_TYPE, document_key, join_lookup
from gangway.llm.workers import apply_text_udf
from gangway.storage import checkpointed

WINDOW_WORDS = 50

_SPANS_SCHEMA = f"doc {KEY_TYPE}, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a duplicate window from ``text``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``: the maximal ranges of removed words, as
    zero-based ``[start, end)`` word indices. Each span is removed with its trailing whitespace; all other text is
    preserved. Texts that are null or shorter than a window are unchanged, and fully duplicated texts become blank.

    ``block_bytes`` sets the block size for :mod:`gangway.llm.census` and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spans = count_windows(
        documents.filter(col("doc_id").isNotNull()),
        partial(_hash_windows, width=window_words),
        partial(_merge_repeats, width=window_words),
        _SPANS_SCHEMA,
        block_bytes=block_bytes,
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        removed_spans = coalesce(matched["spans"], array())
        deduplicated = apply_text_udf(
            documents.sparkSession,
            _remove_spans,
            "text string, n_words bigint, n_removed bigint",
            "text",
            removed_spans,
        )
        return {
            name: deduplicated[name] for name in ("text", "n_words", "n_removed")
        } | {"removed_spans": removed_spans}

    return join_lookup(
        documents, document_key(), checkpointed(spans.distinct()), build_output_columns
    )


def _hash_windows(block: pa.RecordBatch, width: int) -> Windows:
    words = Words.of(block["text"])
    word_hashes = words.hashes()
    window_counts = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(words.word_offsets[:-1], window_counts)
    window_hashes = rolling_hashes(word_hashes, starts, starts + width)
    return Windows(
        block.select(["doc"]),
        window_counts,
        window_hashes,
        rolling_hashes(word_hashes, starts, starts + width, base=MIX_1),
    )


def _merge_repeats(documents: pa.RecordBatch, repeats: Repeats, width: int) -> pa.Table:
    """Merge overlapping or adjacent windows that also occur in an earlier document into spans."""
    is_duplicate = (
        repeats.first_id < documents["doc"].field("doc_id").to_numpy()[repeats.row]
    )
    rows = repeats.row[is_duplicate]
    positions = repeats.position[is_duplicate]
    is_span_start = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(positions, prepend=0) > width
    )
    spans = struct_array(
        start=positions[is_span_start],
        end=positions[np.roll(is_span_start, -1)] + width,
    )
    table = pa.table(
        {
            "doc": documents["doc"],
            "spans": list_array(spans, rows[is_span_start], len(documents)),
        }
    )
    return table.take(np.unique(rows[is_span_start]))


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    words = Words.of(texts)
    spans = span_lists.flatten()
    rows = parent_indices(span_lists.value_lengths().to_numpy())
    start_words, end_words = (
        words.word_offsets[rows] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    text_starts = words.text_offsets[:-1]
    text_ends = words.text_offsets[1:] - 1
    start_bytes = words.starts[start_words]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[end_words], text_ends[rows]
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, end in zip(start_bytes, end_bytes):
        keep_mask[start:end] = False

    def sum_per_text(span_lengths: np.ndarray) -> np.ndarray:
        return np.bincount(rows, span_lengths, len(texts)).astype(np.int64)

    deduplicated = binary_array(
        words.data[keep_mask],
        counts_to_offsets(
            text_ends - text_starts - sum_per_text(end_bytes - start_bytes)
        ),
    )
    text = pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None)
    return struct_array(
        text=text, n_words=words.counts, n_removed=sum_per_text(end_words - start_words)
    )
