"""Near-duplicate detection using an exact metric-space similarity join under Jaccard distance.

Each document is represented by its set of distinct *shingles* (word n-grams); a text with fewer words than the shingle
width has a single shingle containing all of them. Words are split on ASCII whitespace, and only A to Z are lowercased.
Two documents *match* if their sets meet the similarity threshold. A null or blank text has an empty set and no matches.

Random pivots cannot partition the corpus: unrelated texts are all at distance 1 from them, so every document would be
replicated to every window. The first level therefore uses one pivot per shingle, the earliest document containing it,
with prefix filtering. At most ``r * n`` of a set's ``n`` shingles can be missing from a set at distance ``r``, so two
matching sets share one of their ``r * n + 1`` rarest shingles, and a document is assigned to the regions of those
shingles' pivots. Most documents are alone in their regions and are pruned. The remaining regions are partitioned by
Voronoi cells and triangle-inequality windows; see :mod:`gangway.llm.regions`.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from gangway.llm.arrays import (
    Words,
    binary_array,
    list_array,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from gangway.llm.census import BLOCK_BYTES, Repeats, Windows, count_windows
from gangway.llm.components import connected_components
from gangway.llm.frames import (
    KEY_TYPE,
    Materialiser,
    broadcast_if_small,
    filter_by_key,
    select_keyed_texts,
    join_lookup,
    workspace,
)
from gangway.llm.regions import REGION_SHINGLES, connect_regions
from gangway.llm.workers import apply_text_udf
from gangway.storage import checkpointed

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

_PROFILE_SCHEMA = f"doc {KEY_TYPE}, fingerprint binary, n_shingles bigint, centrality double, regions array<bigint>"


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Rows are matched on text only, regardless of their ids. An unmatched row gets its own id, and null ids are ignored
    when choosing the smallest. Other columns are dropped. ``block_bytes`` and ``region_shingles`` control task size and
    do not affect the result.
    """
    groups = _find_duplicate_groups(
        documents, shingle_words, min_similarity, block_bytes, region_shingles
    )
    return groups.select(
        "doc.doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group unchanged.

    Only one row per group is kept, even if that id is duplicated. Null and blank texts have no group and are all kept.
    """
    groups = _find_duplicate_groups(
        documents, shingle_words, min_similarity, block_bytes, region_shingles
    ).filter("n_shingles > 0")
    key_counts = groups.groupBy(
        "doc", (col("doc") == col("first")).alias("is_first")
    ).count()
    duplicate_keys = checkpointed(key_counts.filter("count > 1 OR NOT is_first"))
    unique_docs = filter_by_key(documents, duplicate_keys, keep=False)
    repeated_canonical_keys = duplicate_keys.filter("is_first")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_key(documents, repeated_canonical_keys, keep=True).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _find_duplicate_groups(
    documents: DataFrame,
    width: int,
    min_similarity: float,
    block_bytes: int,
    capacity: int,
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and ``first``, the key of its group's canonical document."""
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be above 0 and at most 1"
        )
    similarity = Fraction(min_similarity).limit_denominator(10**6)
    with workspace(documents.sparkSession) as materialise:
        # A hash collision only adds candidates to a region, so the result is still exact with 32-bit keys.
        shingle_fn = partial(_hash_shingles, width=width)
        profile_fn = partial(_choose_regions, similarity=similarity)
        profiles = count_windows(
            documents,
            shingle_fn,
            profile_fn,
            _PROFILE_SCHEMA,
            key_type=np.uint32,
            block_bytes=block_bytes,
        )
        profiles = materialise(
            profiles.withColumn("node", monotonically_increasing_id())
        )

        # Collapse identical shingle sets into one node so that exact duplicates are never compared.
        first_row = _min_by_document_key(
            struct("doc", "node", "n_shingles", "centrality", "regions")
        )
        distinct_sets = (
            profiles.filter(size("regions") > 0)
            .groupBy("fingerprint")
            .agg(first_row.alias("first"))
        )
        distinct_sets = materialise(distinct_sets.select("fingerprint", "first.*"))

        members = materialise(
            _region_members(documents, distinct_sets, width, materialise)
        )
        components = connected_components(
            connect_regions(members, similarity, materialise, capacity), materialise
        )
        set_groups = distinct_sets.join(broadcast_if_small(components), "node", "left")
        set_groups = set_groups.select(
            "fingerprint", "doc", coalesce("group", "node").alias("group")
        )
        canonical_keys = materialise(
            set_groups.groupBy("group").agg(
                _min_by_document_key(col("doc")).alias("first")
            )
        )
        canonical_lookup = materialise(
            set_groups.join(broadcast_if_small(canonical_keys), "group").select(
                "fingerprint", "first"
            )
        )

        def resolve_canonical_key(lookup_row: Column) -> dict[str, Column]:
            return {"first": coalesce(lookup_row["first"], "doc")}

        resolved = join_lookup(
            profiles, col("fingerprint"), canonical_lookup, resolve_canonical_key
        )
        return checkpointed(resolved.select("doc", "n_shingles", "first"))


def _min_by_document_key(value: Column) -> Column:
    return min_by(value, struct(col("doc.doc_id").isNull(), "doc"))


def _region_members(
    documents: DataFrame,
    distinct_sets: DataFrame,
    width: int,
    materialise: Materialiser,
) -> DataFrame:
    """Return one row per shingle set and region, with its shingles, excluding single-member regions."""
    memberships = distinct_sets.select(
        "doc", "node", "n_shingles", "centrality", explode("regions").alias("region")
    )
    shared_regions = materialise(
        memberships.groupBy("region").count().filter("count > 1").select("region")
    )
    by_node = memberships.join(broadcast_if_small(shared_regions), "region").groupBy(
        "doc", "node", "n_shingles", "centrality"
    )
    candidates = materialise(by_node.agg(collect_list("region").alias("regions")))

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return binary_array(*_shingle_sets(texts, width))

    texts = (
        select_keyed_texts(documents)
        .join(broadcast_if_small(candidates), "doc")
        .dropDuplicates(["node"])
    )
    with_shingles = texts.withColumn(
        "shingles",
        apply_text_udf(documents.sparkSession, compute_shingles, "binary", "text"),
    )
    return with_shingles.select(
        explode("regions").alias("region"),
        "node",
        "n_shingles",
        "centrality",
        "shingles",
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words = Words.of(texts, lower_case=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.word_offsets[:-1], counts)
    offsets = counts_to_offsets(counts)
    hashes = rolling_hashes(
        words.hashes(),
        starts,
        starts + np.repeat(np.minimum(words.counts, width), counts),
    )
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], counts_to_offsets(is_first_occurrence)[offsets]


def _hash_shingles(block: pa.RecordBatch, width: int) -> Windows:
    hashes, offsets = _shingle_sets(block["text"], width)
    fingerprints = pa.array(
        [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
    )
    documents = pa.record_batch({"doc": block["doc"], "fingerprint": fingerprints})
    return Windows(documents, np.diff(offsets), hashes, hashes >> 32)


def _choose_regions(
    documents: pa.RecordBatch, repeats: Repeats, similarity: Fraction
) -> pa.Table:
    """Assign each document to the pivots of its rarest shingles, skipping shingles unique to that document.

    Centrality measures how common a document's shingles are; it is highest for the original of many edited copies.
    """
    set_sizes = documents["n_windows"].to_numpy()
    min_overlap = -(-set_sizes * similarity.numerator // similarity.denominator)
    shared_counts = np.bincount(repeats.row, minlength=len(set_sizes))
    is_candidate = (shared_counts >= min_overlap) & (set_sizes > 0)

    row, _, frequency, pivot = (values[is_candidate[repeats.row]] for values in repeats)
    rarest_first = np.lexsort((pivot, frequency, row))
    prefix_indices = rarest_first[
        concat_ranges(
            counts_to_offsets(shared_counts[is_candidate])[:-1],
            (shared_counts - min_overlap + 1)[is_candidate],
        )
    ]
    memberships = pa.table(
        {"row": row[prefix_indices], "pivot": pivot[prefix_indices]}
    ).group_by(["row", "pivot"], use_threads=False)
    row, pivot = (
        column.to_numpy() for column in memberships.aggregate([]).sort_by("row").columns
    )
    return pa.table(
        {
            "doc": documents["doc"],
            "fingerprint": documents["fingerprint"],
            "n_shingles": set_sizes,
            "centrality": np.bincount(
                repeats.row, np.log(repeats.total), len(set_sizes)
            )
            / np.maximum(set_sizes, 1),
            "regions": list_array(pivot, row, len(set_sizes)),
        }
    )
