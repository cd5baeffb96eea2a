"""Tests for splitting documents into contiguous shards balanced by byte size."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gangway.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

TYPICAL_ROWS = [(i * 37 % 1000, generate_text(i, i % 50)) for i in range(1000)]
SKEWED_ROWS = TYPICAL_ROWS + [(500, "one row, many times")] * 600


def estimate_row_bytes(text):
    return len((text or "").encode()) + 16


@pytest.mark.parametrize(
    "rows", [SKEWED_ROWS, EDGE_CASE_ROWS, []], ids=["hot", "odd", "none"]
)
def test_shards_are_assigned_by_global_prefix_sum(spark, many_slices, rows):
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    sharded_df = assign_shards(documents_df.selectExpr("*", "'stale' AS shard"), 7)
    assert sharded_df.columns == [*documents_df.columns, "shard", "slot"]
    sharded_rows = sharded_df.orderBy("shard", "slot").collect()
    assert to_sorted_tuples(row[:2] for row in sharded_rows) == to_sorted_tuples(rows)

    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in sharded_rows]
    assert sort_keys == sorted(sort_keys)
    total_bytes = sum(estimate_row_bytes(text) for _, text in rows)
    byte_offset = 0
    row_sizes_by_shard = defaultdict(list)
    for row in sharded_rows:
        assert (row.shard, row.slot) == (
            7 * (2 * byte_offset + estimate_row_bytes(row.text)) // (2 * total_bytes),
            len(row_sizes_by_shard[row.shard]),
        )
        row_sizes_by_shard[row.shard].append(estimate_row_bytes(row.text))
        byte_offset += estimate_row_bytes(row.text)
    assert all(
        abs(sum(sizes) - total_bytes / 7)
        < max(estimate_row_bytes(text) for _, text in rows)
        for sizes in row_sizes_by_shard.values()
    )


def test_written_shards_read_back_in_order(spark, many_slices, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, TYPICAL_ROWS), 3),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) > 3
    written_rows = [
        (row["doc_id"], row["text"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == sorted(TYPICAL_ROWS)
