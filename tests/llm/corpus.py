"""Small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from pathlib import Path

import pyarrow as pa

from gangway.llm.tokens import DEFAULT_TOKENIZER
from gangway.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate a text of random words. Texts from different seeds have no overlapping passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdklmnrst", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_case(text):
    return (text or "").translate(_TO_LOWER_CASE)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Ünï\u00a0çode  ÉÈ \u2003 漢字かな 🙂🙂 nul\x00byte\x1f"),
    (9006, generate_text("long", 60_000)),
    (9007, "x" * 70_000),
    (9008, "\n" * 3_000 + "end"),
    (9009, generate_text("twice", 70)),
    (9009, generate_text("twice", 70)),
    (9010, generate_text("shared id", 60)),
    (9010, generate_text("same id, other text", 65)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), generate_text("lowest id", 55)),
    (2**63 - 1, generate_text("highest id", 55)),
]


def create_documents_df(spark, rows, num_partitions=3):
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def add_conflicting_columns(documents, *extra_names):
    """Add columns whose names collide with the operators' internal columns."""
    names = [
        "doc",
        "row",
        "found0",
        "draw",
        "row_no",
        "original",
        "node",
        "group",
        "count",
        "size",
        "a.b",
    ]
    return documents.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, *extra_names))
    )


def to_text_array(rows):
    return pa.array([text for _, text in rows], pa.string())


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)
