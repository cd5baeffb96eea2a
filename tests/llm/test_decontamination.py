"""Tests for phrase search and benchmark contamination, validated against a brute-force scan."""

import random
import re

import pytest

from gangway.llm import frames
from gangway.llm.decontamination import drop_contaminated, measure_contamination
from gangway.llm.phrases import find_phrases, term_frequencies, split_terms
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    lower_case,
    generate_text,
    add_conflicting_columns,
)
from tests.support import physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_case(text))


def brute_force_contamination(rows, items):
    item_terms = [
        (item_id, extract_terms(text)) for item_id, text in items if extract_terms(text)
    ]
    ngrams = [
        (item_id, terms[pos : pos + 10])
        for item_id, terms in item_terms
        for pos in range(max(len(terms) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = extract_terms(text), set(), set()
        for item_id, ngram in ngrams:
            for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_split_terms_matches_reference_regex(spark):
    text = "x".join(map(chr, range(400))) + " İK ÉCOLE"
    assert create_documents_df(spark, [(1, text)]).select(split_terms("text")).first()[
        0
    ] == extract_terms(text)


@pytest.mark.parametrize(
    ("limit", "first_step"), [(1000, "BroadcastHashJoin"), (-1, "partial_count")]
)
def test_postings_are_filtered_or_preaggregated_before_shuffle(
    spark, monkeypatch, limit, first_step
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    counts_df = term_frequencies(
        create_documents_df(spark, [(1, "a b A")]),
        create_small_dataframe(spark, ["a", "z"], "term string"),
    )
    assert (
        re.findall(r"\w+Join|partial_count", physical_plan(counts_df))[-1] == first_step
    )
    assert counts_df.collect() == [("a", 2)]


def test_contamination_matches_brute_force(spark):
    question = generate_text("question", 25)
    unseen = generate_text("unseen", 30)
    words = question.split()
    items = [
        (10, question),
        (9, " ".join(words[5:18])),
        (10, question),
        (3, unseen),
        (4, "To be!"),
        (5, "la " * 12),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, "nameless item"),
        (8, generate_text("twice", 10)),
    ]
    rows = [
        (i, f"{generate_text(i, 9)} {question} {generate_text(-i, i % 3)}")
        for i in range(30)
    ]
    rows += [
        (40, "-\n".join(words[2:14]).upper()),
        (41, " ".join(words[:9])),
        (42, " ".join(words[:9] + words[10:19])),
    ]
    rows += [
        (43, "to be, or not TO_BE"),
        (44, "la " * 9),
        (45, "la " * 30),
        (46, "a nameless item"),
        (None, question),
    ]
    rows += [(9010, question), *EDGE_CASE_ROWS]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)

    expected = list(brute_force_contamination(rows, items))
    contamination_df = measure_contamination(documents_df, benchmark_df).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert to_sorted_tuples(contamination_df.collect()) == to_sorted_tuples(expected)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    uncontaminated_rows = [
        row for row, (_, _, n_hit, _) in zip(rows, expected) if not n_hit
    ]
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        uncontaminated_rows
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_without_broadcasts(spark, monkeypatch, slop):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdefg", [9, 5, 4, 3, 2, 1, 1], k=rng.randrange(60))
        for _ in range(40)
    ]
    phrases = {tuple(rng.choices("abcdefgz", k=rng.randint(1, 4))) for _ in range(40)}
    expected = [
        (doc_id, start, list(phrase))
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for start, word in enumerate(words)
        if word == phrase[0]
        and all(
            term in words[max(pos - slop, 0) : pos + slop + 1]
            for pos, term in enumerate(phrase, start)
        )
    ]
    queries_df = create_small_dataframe(
        spark,
        [(phrase,) for phrase in [*phrases, *phrases, (), None]],
        "terms array<string>",
    )
    matches_df = find_phrases(
        create_documents_df(spark, enumerate(map(" ".join, texts))), queries_df, slop
    )
    assert to_sorted_tuples(
        matches_df.select("doc.doc_id", "start", "terms").collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    contamination_df = measure_contamination(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
    )
    assert to_sorted_tuples(contamination_df.drop("text").collect()) == list(
        brute_force_contamination(rows, items)
    )
