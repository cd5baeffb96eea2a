"""Exact token counts and token ids, using a two-tier lookup to avoid most tokenizer calls.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. Tasks split at the same
boundaries, look each pre-token up in a broadcast hash table of frequent ones, and send misses to the tokenizer through
a cache that lasts for the worker's lifetime. No shuffle is needed. Text is split only at boundaries known to be safe,
so an entry may contain several pre-tokens, which the tokenizer then splits. Other tokenizer types get unsplit texts.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, substring
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gangway.llm.arrays import (
    GOLDEN,
    MIX_1,
    binary_array,
    flatten_bytes,
    leading_bytes,
    counts_to_offsets,
    concat_ranges,
)
from gangway.llm.frames import bounded_sample, deterministic_rand
from gangway.llm.workers import apply_text_udf, prepare_workers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The sample only determines which pre-tokens are in the lookup table. It does not affect token counts or ids.
SAMPLE_DOCUMENTS = 4096
SAMPLE_CHARACTERS = 2048

TABLE_ENTRIES = 2**17
CACHE_BYTES = 48 * 2**20

_SLOT_BITS = 20
_KEY_BYTES = 15
_CACHE_ENTRY_BYTES = 120

# UTF-8 encodings of the non-ASCII characters classified as whitespace in any Unicode version.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code_point).encode(), "big")
    for code_point in (
        0x85,
        0xA0,
        0x1680,
        0x180E,
        *range(0x2000, 0x200C),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
]


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``: the token count of ``text``, without truncation or added special tokens; 0 if null or empty.

    ``tokenizer_path`` is a ``tokenizers`` file (.json) or a SentencePiece model (.model), and only needs to be readable
    on the driver. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    encoder = broadcast_encoder(documents, tokenizer_path)
    counts = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(encoder.value.count(texts)),
        "bigint",
        "text",
    )
    return documents.withColumn("n_tokens", counts)


def broadcast_encoder(
    documents: DataFrame, tokenizer_path: str | None = None
) -> Broadcast[Encoder]:
    """Broadcast an encoder with a lookup table of up to ``TABLE_ENTRIES`` frequent pre-tokens from ``documents``."""
    path = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    start = deterministic_rand("text") * greatest(
        length("text") - SAMPLE_CHARACTERS, lit(0)
    )
    excerpts = documents.select(
        substring("text", start.cast("int") + 1, SAMPLE_CHARACTERS).alias("text")
    )
    sample = (
        bounded_sample(excerpts, SAMPLE_DOCUMENTS).toArrow()["text"].combine_chunks()
    )
    prepare_workers(documents.sparkSession)
    return documents.sparkSession.sparkContext.broadcast(Encoder(path, sample))


class Encoder:
    """Tokenizer wrapper with a lookup table of the frequent pre-tokens in ``sample`` and a cache for table misses."""

    def __init__(self, path: Path, sample: pa.Array) -> None:
        self._definition = path.read_bytes()
        self._is_json = path.suffix == ".json"
        self._cuts = _find_safe_boundaries(
            json.loads(self._definition) if self._is_json else {}
        )
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

        data, text_offsets = flatten_bytes(sample)
        frequencies = (
            binary_array(data, self._edges(data, text_offsets))
            .value_counts()
            .sort("descending", by="counts")
        )
        top_entries = [
            entry
            for entry in frequencies.field("values").to_pylist()
            if len(entry) <= _KEY_BYTES
        ][:TABLE_ENTRIES]
        # Unused slots point to an empty-string sentinel, which never matches a pre-token.
        entries = [b"", *top_entries]
        *self._keys, slots = _keys_and_slots(*flatten_bytes(pa.array(entries)))
        occupied_slots, most_frequent = np.unique(slots, return_index=True)
        self._entry_in_slot = np.zeros(2**_SLOT_BITS, np.int32)
        self._entry_in_slot[occupied_slots] = most_frequent
        self._ids, self._lengths = _flatten_ids(
            [self._tokenize(entry) for entry in entries]
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        entries, text_boundaries, _, lengths = self._look_up(texts)
        return np.diff(counts_to_offsets(lengths[entries])[text_boundaries])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offset into it."""
        entries, text_boundaries, ids, lengths = self._look_up(texts)
        token_counts = lengths[entries]
        return (
            ids[concat_ranges(counts_to_offsets(lengths)[entries], token_counts)],
            counts_to_offsets(token_counts)[text_boundaries],
        )

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's entry index, each text's pre-token offset, and the entries' token ids and counts."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._edges(data, text_offsets)
        head, tail, slots = _keys_and_slots(data, boundaries)
        entries = self._entry_in_slot[slots].astype(np.intp)
        miss_indices = np.flatnonzero(
            (self._keys[0][entries] != head) | (self._keys[1][entries] != tail)
        )

        misses = binary_array(data, boundaries).take(miss_indices).dictionary_encode()
        entries[miss_indices] = len(self._lengths) + misses.indices.to_numpy()
        ids, lengths = _flatten_ids(
            [
                self._cache.get(miss) or self._learn(miss)
                for miss in misses.dictionary.to_pylist()
            ]
        )
        return (
            entries,
            boundaries.searchsorted(text_offsets),
            np.append(self._ids, ids),
            np.append(self._lengths, lengths),
        )

    def _edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        last_three_bytes = sum(
            data.take(multibyte_ends - lag, mode="clip").astype(int) << 8 * (lag - 1)
            for lag in (1, 2, 3)
        )
        is_boundary[multibyte_ends] = ~np.isin(
            last_three_bytes, _MULTIBYTE_SPACES
        ) & ~np.isin(last_three_bytes & 0xFFFF, _MULTIBYTE_SPACES)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, entry: bytes) -> bytes:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        ids = self._cache[entry] = self._tokenize(entry)
        self._cached_bytes += len(entry) + len(ids) + _CACHE_ENTRY_BYTES
        return ids

    def _tokenize(self, entry: bytes) -> bytes:
        return np.array(
            self._library(entry.decode(errors="replace")), ID_TYPE
        ).tobytes()

    @cached_property
    def _library(self) -> Callable[[str], list[int]]:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._definition).encode
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _find_safe_boundaries(config: dict) -> np.ndarray:
    """Return a mask of the adjacent byte pairs between which text can be split without changing its tokenization.

    Splitting is unsafe after whitespace (how a whitespace run is split depends on what follows it), after an apostrophe
    (which may start a contraction), and inside a special token.
    """
    is_safe = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    needs_context = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_byte_level
        or config.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or needs_context
    ):
        return is_safe

    letters = string.ascii_letters.encode()
    digits = string.digits.encode()
    punctuation = string.punctuation.encode()
    for left_bytes, right_bytes in [
        (
            letters + digits + punctuation + bytes(range(0x80, 0xC0)),
            string.whitespace.encode(),
        ),
        (letters, digits + punctuation),
        (digits, letters + punctuation),
        (punctuation.replace(b"'", b""), letters + digits),
    ]:
        is_safe[np.ix_(list(left_bytes), list(right_bytes))] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            is_safe[pair] = False
    return is_safe


def _keys_and_slots(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's key, as two 64-bit integers, and its hash table slot.

    The key stores up to 15 bytes of the pre-token plus its length, so lookups have no false positives.
    """
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    head = leading_bytes(data, starts, lengths)
    tail = leading_bytes(data, starts + 8, lengths - 8) << 8 | np.minimum(
        lengths, _KEY_BYTES + 1
    ).view(np.uint64)
    return (
        head,
        tail,
        ((head * GOLDEN + tail * MIX_1) >> (64 - _SLOT_BITS)).view(np.int64),
    )


def _flatten_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
    return np.frombuffer(b"".join(encoded), ID_TYPE), sizes // ID_TYPE.itemsize
