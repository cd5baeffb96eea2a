"""Tests for the size limits on text batches, blocks and slices in Python workers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    prepare_workers,
    iter_text_blocks,
    iter_text_slices,
)


def collect_text_blocks(texts, batch_rows, max_bytes):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(batch_rows)
    return [block["text"].to_pylist() for block in iter_text_blocks(batches, max_bytes)]


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 30, "", "dd"])
    assert list(iter_text_slices(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.none() | st.text(max_size=90), max_size=30),
    st.integers(1, 7),
    st.integers(1, 200),
)
def test_blocks_are_lossless_bounded_and_independent_of_batch_size(
    texts, batch_rows, max_bytes
):
    blocks = collect_text_blocks(texts, batch_rows, max_bytes)
    assert blocks == collect_text_blocks(texts, None, max_bytes)
    assert [text for block in blocks for text in block] == texts
    assert all(blocks)
    assert all(
        len(block) == 1 or len("".join(filter(None, block)).encode()) <= max_bytes
        for block in blocks
    )


def test_block_can_span_multiple_batches():
    assert collect_text_blocks(["word"] * 50, 3, 10_000) == [["word"] * 50]


def test_empty_texts_count_toward_block_size_limit():
    assert max(map(len, collect_text_blocks([None, ""] * 500, 100, 320))) <= 20


def test_prepare_workers_limits_arrow_batch_size(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    texts_df = spark.range(0, 1200, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) > 2 * BATCH_BYTES
    assert max(sizes) < 1.1 * BATCH_BYTES


def test_prepare_workers_preserves_configured_batch_limit(spark, set_conf):
    set_conf(BATCH_BYTES_CONF, "9m")
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONF) == "9m"
