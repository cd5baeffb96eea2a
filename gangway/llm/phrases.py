"""Phrase and proximity search with a positional inverted index. No Python runs on executors.

A term's posting list holds the document and position of each occurrence. Subtracting the term's offset in a phrase
gives the phrase's candidate start positions. Intersecting these lists for the phrase's rarest terms, its *anchors*,
leaves few candidates to verify against the remaining terms. This avoids building long posting lists for common words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from gangway.llm.frames import (
    Materialiser,
    broadcast_if_small,
    filter_by_key,
    is_broadcastable,
    select_keyed_texts,
    workspace,
)
from gangway.storage import checkpointed

ANCHORS = 2

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def split_terms(text: str | Column) -> Column:
    """Split text into terms on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    normalised = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(coalesce(normalised, lit("")), " "), "")


def build_postings(documents: DataFrame) -> DataFrame:
    """Return the ``doc``, zero-based ``position`` and ``term`` of every term occurrence."""
    return select_keyed_texts(documents).select(
        "doc", posexplode(split_terms("text")).alias("position", "term")
    )


def term_frequencies(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``term`` in ``vocabulary``, omitting terms that never occur.

    ``vocabulary`` must be materialised and deduplicated. It is joined before the aggregation if small enough to
    broadcast and after it otherwise, so individual postings are never shuffled.
    """
    if is_broadcastable(vocabulary):
        return (
            build_postings(documents)
            .join(broadcast(vocabulary), "term")
            .groupBy("term")
            .count()
        )
    return (
        build_postings(documents)
        .groupBy("term")
        .count()
        .join(vocabulary.hint("merge"), "term")
    )


def find_phrases(documents: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return the ``doc``, ``start`` position and ``terms`` of each distinct phrase match.

    With ``slop``, the first term must be at ``start`` and each later term within ``slop`` words of its expected
    position. Null or empty phrases match nothing, and duplicate phrases or documents produce no extra rows.
    """
    with workspace(documents.sparkSession) as materialise:
        distinct_phrases = phrases.select("terms").filter(size("terms") > 0).distinct()
        keyed_phrases = materialise(
            distinct_phrases.withColumn("phrase", monotonically_increasing_id())
        )
        phrase_anchors = materialise(
            _choose_anchors(documents, keyed_phrases, materialise)
        )
        anchor_terms = materialise(
            phrase_anchors.select(explode("anchors.term").alias("term")).distinct()
        )
        postings = materialise(
            build_postings(documents).join(
                broadcast_if_small(anchor_terms), "term", "semi"
            )
        )
        candidate_starts = materialise(
            _intersect_postings(postings, phrase_anchors, slop)
        )

        candidate_docs = filter_by_key(
            documents.select("doc_id", "text"),
            materialise(candidate_starts.select("doc").distinct()),
            keep=True,
        )
        doc_words = (
            select_keyed_texts(candidate_docs)
            .dropDuplicates(["doc"])
            .select("doc", split_terms("text").alias("words"))
        )
        candidates = candidate_starts.join(
            broadcast_if_small(keyed_phrases), "phrase"
        ).join(doc_words.hint("merge"), "doc")
        return checkpointed(
            candidates.filter(_matches_phrase(slop)).select("doc", "start", "terms")
        )


def _choose_anchors(
    documents: DataFrame, phrases: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Select each phrase's rarest terms in the corpus, with their offsets. Drop phrases with a term that never occurs."""
    terms = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
    frequencies = materialise(
        term_frequencies(documents, materialise(terms.select("term").distinct()))
    )
    rarest_first = sort_array(collect_list(struct("count", "offset", "term")))
    by_phrase = terms.join(broadcast_if_small(frequencies), "term", "left").groupBy(
        "phrase"
    )
    phrase_anchors = by_phrase.agg(F.slice(rarest_first, 1, ANCHORS).alias("anchors"))
    return phrase_anchors.filter(col("anchors")[0]["count"].isNotNull())


def _intersect_postings(
    postings: DataFrame, phrase_anchors: DataFrame, slop: int
) -> DataFrame:
    """Intersect each phrase's anchor posting lists and return the ``doc``, ``phrase`` and ``start`` of each candidate."""

    def expand_by_slop(position: Column) -> Column:
        return explode(sequence(position - slop, position + slop)) if slop else position

    # Phrases with fewer than ANCHORS terms reuse their rarest term.
    anchors = [
        coalesce(get("anchors", rank), col("anchors")[0]) for rank in range(ANCHORS)
    ]
    anchor_columns = [
        anchor[field].alias(f"{field}{rank}")
        for rank, anchor in enumerate(anchors)
        for field in ("term", "offset")
    ]
    candidates = postings.join(
        broadcast_if_small(phrase_anchors.select("phrase", *anchor_columns)),
        col("term") == col("term0"),
    )
    candidates = candidates.withColumn(
        "start", expand_by_slop(col("position") - col("offset0"))
    ).filter(col("start") >= 0)
    for rank in range(1, ANCHORS):
        expected_positions = candidates.withColumn(
            "position", expand_by_slop(col("start") + col(f"offset{rank}"))
        )
        anchor_terms = broadcast_if_small(
            phrase_anchors.select(anchors[rank]["term"].alias("term"))
        )
        anchor_postings = postings.join(anchor_terms, "term", "semi")
        candidates = expected_positions.withColumn("term", col(f"term{rank}")).join(
            anchor_postings, ["position", "term", "doc"], "semi"
        )
    return candidates.select("doc", "phrase", "start").distinct()


def _matches_phrase(slop: int) -> Column:
    """Build a predicate that checks whether ``terms`` match ``words`` at position ``start``, allowing for ``slop``."""
    start = col("start")
    if not slop:
        return F.slice("words", start + 1, size("terms")) == col("terms")

    def is_within_slop(term: Column, offset: Column) -> Column:
        window_start = greatest(start + offset - slop, lit(0))
        return array_contains(
            F.slice(
                "words", window_start + 1, start + offset + slop - window_start + 1
            ),
            term,
        )

    return (get("words", start) == col("terms")[0]) & array_min(
        transform("terms", is_within_slop)
    )
