"""Tests for batched word splitting, hashing and varint encoding."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.llm.arrays import Words, counts_to_offsets, rolling_hashes
from gangway.llm.varints import pack, unpack
from tests.llm.corpus import lower_case, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAzZ@[é\x00\x08\x0e\u00a0 \t\n\r", max_size=40),
    min_size=1,
    max_size=8,
)
INTEGER_STRATEGY = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_words_match_regex_split_and_hashes_match_only_for_equal_words(
    texts, lowercase
):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lowercase)
    expected = [split_words(lower_case(text) if lowercase else text) for text in texts]
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert actual == [word for doc_words in expected for word in doc_words]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_word_hashes_differ_for_polynomial_hash_collision_inputs():
    thue_morse = "".join("ab"[number.bit_count() % 2] for number in range(4096))
    texts = [thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))]
    texts += ["a", "a\x00", "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    assert len(set(Words.of(pa.array(texts)).hashes())) == len(texts)


def test_rolling_hashes_are_position_independent_and_order_sensitive():
    starts = np.arange(7)
    hashes = rolling_hashes(
        Words.of(pa.array(["a b c x a b c b a"])).hashes(), starts, starts + 3
    )
    assert hashes[0] == hashes[4]
    assert len(set(hashes)) == 6


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(INTEGER_STRATEGY, INTEGER_STRATEGY)), min_size=1))
def test_packed_runs_round_trip_in_any_order(runs):
    records = np.array([record for run in runs for record in run], np.int64).reshape(
        -1, 2
    )
    unpacked, offsets = unpack(
        pack(records, counts_to_offsets([len(run) for run in runs]))[::-1], 2
    )
    assert [list(map(tuple, run)) for run in np.split(unpacked, offsets[1:-1])] == runs[
        ::-1
    ]
