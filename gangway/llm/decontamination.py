"""Detect evaluation benchmark contamination in training documents. No Python runs on executors.

A benchmark has ``item_id`` and ``text`` columns. Its *windows* are the word n-grams of each item. An item shorter than
the window size yields a single window, and one that is null or has no words yields none. Text is tokenised with
:func:`~gangway.llm.phrases.split_terms`, so matching ignores case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from gangway.llm.frames import (
    broadcast_if_small,
    document_key,
    filter_by_key,
    join_lookup,
)
from gangway.llm.phrases import find_phrases, split_terms
from gangway.storage import checkpointed

WINDOW_WORDS = 10


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (the number of words covered by a matching window) and the matching ``item_ids``.

    The ids are distinct and sorted. An item with a null id counts towards ``n_hit`` but is not listed.
    """
    windows = checkpointed(_benchmark_windows(benchmark, window_words))
    matches = find_phrases(documents, windows)

    end = col("start") + size("terms")
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start", end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    hit_counts = (
        matches.select("doc", newly_covered.alias("words"))
        .groupBy("doc")
        .agg(F.sum("words").alias("n_hit"))
    )
    matched_items = (
        matches.select("doc", "terms")
        .distinct()
        .join(broadcast_if_small(windows), "terms")
    )
    items_by_doc = matched_items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    def build_columns(matched_row: Column) -> dict[str, Column]:
        return {
            "n_words": size(split_terms("text")).cast("bigint"),
            "n_hit": coalesce(matched_row["n_hit"], lit(0)),
            "item_ids": coalesce(matched_row["item_ids"], array()),
        }

    return join_lookup(
        documents,
        document_key(),
        checkpointed(hit_counts.join(items_by_doc, "doc")),
        build_columns,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the rest unchanged."""
    matches = find_phrases(documents, _benchmark_windows(benchmark, window_words))
    return filter_by_key(
        documents, checkpointed(matches.select("doc").distinct()), keep=False
    )


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    items = benchmark.select("item_id", split_terms("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, width))
    return items.select("item_id", explode(windows).alias("terms")).distinct()
