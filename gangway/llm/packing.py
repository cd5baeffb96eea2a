"""Packing tokenised documents into training sequences by first-fit decreasing, in independent random groups.

:func:`cut_pieces` tokenises and splits documents, :func:`pack_pieces` assigns the pieces to sequences, and
:func:`assemble_sequences` concatenates their token ids. Token ids are stored in binary columns as little-endian uint32.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gangway.llm.arrays import (
    binary_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from gangway.llm.frames import broadcast_if_small, unnest_row
from gangway.llm.tokens import ID_TYPE, broadcast_encoder
from gangway.llm.workers import prepare_workers, release_memory, iter_text_blocks
from gangway.storage import checkpointed

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
PIECES_PER_GROUP = 4096


def cut_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Each piece has a ``doc_id``, a ``start`` offset in the document, a ``length``, the document's total token count
    ``doc_tokens``, and its token ``ids``. A null or empty text yields one piece containing only ``end_id``. Every row
    is treated as a separate document, even if its id is null or duplicated.
    """
    encoder = broadcast_encoder(documents, tokenizer_path)

    def tokenise_and_split(block: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.value.encode(block["text"])
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        row = parent_indices(piece_counts)
        start = concat_ranges(0, piece_counts) * capacity
        length = np.minimum(doc_tokens[row] - start, capacity)
        piece_token_ids = binary_array(
            np.insert(token_ids, offsets[1:], end_id), counts_to_offsets(length)
        )
        columns = [
            block["doc_id"].take(row),
            start,
            length,
            doc_tokens[row],
            piece_token_ids,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(tokenise_and_split, iter_text_blocks(batches))

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenise_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Sequences are filled contiguously from 0.

    Pieces are grouped by a hash of ``doc_id``, ``start`` and ``seed``, so the result does not depend on the input
    partitioning. Only duplicate hashes are salted with the row number, to avoid skewing a single group. Sequence ids
    are unique but not consecutive.
    """
    prepare_workers(pieces.sparkSession)
    piece_hash = xxhash64("doc_id", "start", lit(seed)).alias("draw")
    row_no = monotonically_increasing_id().alias("row_no")
    rows = checkpointed(pieces.select(struct("*").alias("row"), piece_hash, row_no))
    hash_counts = checkpointed(rows.groupBy("draw").agg(count("*").alias("copies")))
    n_groups = math.ceil(
        (hash_counts.agg(F.sum("copies")).first()[0] or 1) / pieces_per_group
    )
    with_counts = rows.join(
        broadcast_if_small(hash_counts.filter("copies > 1")), "draw", "left"
    )
    group_id = pmod(
        xxhash64("draw", when(col("copies") > 1, col("row_no"))), lit(n_groups)
    )

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        order = np.lexsort((group["row_no"].to_numpy(), group["draw"].to_numpy()))
        assignments = first_fit_decreasing(
            group["length"].take(order).to_pylist(), capacity
        )
        bins, offsets = (values[np.argsort(order)] for values in assignments)
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    grouped = with_counts.select(
        "row", "row.length", "draw", "row_no", group_id.alias("group")
    ).groupBy("group")
    return unnest_row(
        grouped.applyInArrow(pack_group, schema), ["sequence_id", "offset"]
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``capacity``, and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        lit(np.array(padding_id, ID_TYPE).tobytes()),
    )
    columns = {
        "ids": padded_ids,
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
    }
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin that fits. Return each item's bin index and offset in that bin.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    the first bin that fits is found in one root-to-leaf traversal.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        length, node = lengths[item], 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
