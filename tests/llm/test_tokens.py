"""Tests for token counting and sequence packing, validated against the tokenizer libraries."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gangway.llm import tokens
from gangway.llm.packing import (
    assemble_sequences,
    cut_pieces,
    first_fit_decreasing,
    pack_pieces,
)
from gangway.llm.tokens import Encoder, count_tokens
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import physical_plan

FRAGMENTS = [*" \t\n\r\x0b\x1c\x00\x85\xa0\u2003\u2028\u3000.,!'<|>1é漢🙂"]
FRAGMENTS += ["  ", "the", "'s", "'ll", "ß²", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        get_tokenizer_path(),
        pa.array(["".join(random.Random(0).choices(FRAGMENTS, k=3000))]),
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_token_ids(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library_ids(text) for text in texts
    ]
    assert (
        encoder.count(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )


def test_cache_stores_only_lookup_misses_and_is_bounded(monkeypatch, library_ids):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    encoder = Encoder(get_tokenizer_path(), pa.array([" known words"]))
    encoder.count(pa.array([" words known stranger stranger"]))
    assert list(encoder._cache) == [b" stranger"]
    assert encoder.count(pa.array([generate_text(0, 500)])) == len(
        library_ids(generate_text(0, 500))
    )
    assert len(encoder._cache) < 20


def test_supports_other_tokenizer_types():
    texts = ["Hello,  wide\nworld!", "", "naïve 漢字"]
    sentencepiece_path = get_tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = get_tokenizer_path("word_bpe_49k.json")
    expected = {
        sentencepiece_path: SentencePieceProcessor(
            model_file=str(sentencepiece_path)
        ).encode(texts),
        word_bpe_path: Tokenizer.from_file(str(word_bpe_path)).encode_batch(
            texts, add_special_tokens=False
        ),
    }
    for path, encodings in expected.items():
        assert Encoder(path, pa.array(texts)).count(pa.array(texts)).tolist() == list(
            map(len, encodings)
        )


def test_count_tokens_handles_edge_case_rows_without_shuffle(spark, library_ids):
    counts_df = count_tokens(
        add_conflicting_columns(
            create_small_dataframe(spark, EDGE_CASE_ROWS, "doc_id bigint, text string")
        )
    )
    expected = [(doc_id, len(library_ids(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_tokens").collect()
    ) == to_sorted_tuples(expected)
    assert "Exchange" not in physical_plan(counts_df)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


def test_packing_round_trip(spark, library_ids):
    rows = [(i, generate_text(i, i * 7 % 90)) for i in range(300)] + EDGE_CASE_ROWS
    chunks_df = cut_pieces(
        add_conflicting_columns(create_documents_df(spark, rows)), capacity=256
    )
    packed_df = pack_pieces(chunks_df, capacity=256, pieces_per_group=400)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 256).collect()
    }

    actual, tokens_per_sequence = [], defaultdict(int)
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == tokens_per_sequence[chunk.sequence_id]
        tokens_per_sequence[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids))
    tokenized_docs = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 256)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert {len(ids) for ids in sequences.values()} == {256}
    assert sum(tokens_per_sequence.values()) > 0.98 * 256 * len(sequences)


def test_packing_is_independent_of_partitioning_and_avoids_skew_from_duplicates(spark):
    def pack(rows, num_partitions):
        chunks_df = create_small_dataframe(
            spark, rows, "doc_id bigint, start bigint, length bigint"
        ).repartition(num_partitions)
        return pack_pieces(chunks_df, capacity=10, pieces_per_group=50).collect()

    distinct_rows = [(i, 0, 1 + i % 9) for i in range(400)]
    assert to_sorted_tuples(pack(distinct_rows, 1)) == to_sorted_tuples(
        pack(distinct_rows, 5)
    )
    assert (
        max(
            Counter(
                chunk.sequence_id >> 32
                for chunk in pack(distinct_rows + [(None, 0, 3)] * 400, 2)
            ).values()
        )
        < 100
    )


def test_empty_input(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []
    assert pack_pieces(cut_pieces(create_documents_df(spark, []))).collect() == []
