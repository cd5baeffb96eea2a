"""Exact, recursive similarity join of shingle sets within regions of any size.

A region that fits in one task is joined locally. A larger one is partitioned across tasks, which compute the distances
from its members to its pivots. The resulting Voronoi cells, with their windows, become the regions of the next level.

Pivots cannot split a dense cluster of near duplicates, but they can connect it. Members that match the pivot with the
most matches, the *hub*, need not be compared with each other or with members outside the hub's window. The remaining
candidates are joined in tiles, each a pair of bounded chunks, so no match is missed and no task loads a whole cluster.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gangway.llm.arrays import list_array
from gangway.llm.frames import Materialiser, broadcast_if_small
from gangway.llm.voronoi import PIVOTS, MAX_SPLIT_COST_RATIO, ShingleSets

REGION_SHINGLES = 1_000_000

# Fixed cost added to each member's shingle count, so that capacity limits a task's number of sets as well as its bytes.
_MEMBER_OVERHEAD = 250

_MEMBER_COLUMNS = ["region", "node", "n_shingles", "centrality", "shingles"]
_PIVOT_ASSIGNMENT_SCHEMA = (
    "region bigint, node bigint, n_shingles bigint, centrality double, shingles binary, "
    "cells array<bigint>, linked array<bigint>, near array<bigint>"
)


def connect_regions(
    members: DataFrame,
    similarity: Fraction,
    materialise: Materialiser,
    capacity: int = REGION_SHINGLES,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as an all-pairs similarity join in each region.

    ``members`` must be materialised and have ``region``, ``node``, ``shingles``, ``n_shingles`` and ``centrality``. A
    region's most central member is always one of its pivots. Each task processes about ``capacity`` shingles.
    """
    edges = []
    for level in count():
        region_sizes = members.groupBy("region").agg(
            F.count("*").alias("size"),
            _chunk_count(_member_weight(), capacity).alias("parts"),
        )
        large_regions = materialise(
            region_sizes.filter((col("parts") > 1) & (col("size") > 2 * PIVOTS))
        )
        if large_regions.isEmpty():
            break
        large_regions = broadcast_if_small(large_regions)
        edges.append(
            _join_within_regions(
                members.join(large_regions, "region", "anti"), col("node"), similarity
            )
        )

        assignments = materialise(
            _assign_to_pivots(
                members.join(large_regions, "region"), level, similarity, materialise
            )
        )
        with_split_plan = assignments.join(
            broadcast_if_small(
                materialise(_plan_splits(assignments).join(large_regions, "region"))
            ),
            "region",
        )
        should_split = col("pairs_in_cells") < MAX_SPLIT_COST_RATIO * F.pow("size", 2)
        edges.append(
            _join_around_hubs(
                with_split_plan.filter(~should_split), similarity, capacity, materialise
            )
        )
        cell_members = with_split_plan.filter(should_split).withColumn(
            "cell", explode("cells")
        )
        members = materialise(
            cell_members.withColumn("region", xxhash64("region", "cell")).select(
                *_MEMBER_COLUMNS
            )
        )
    return reduce(
        DataFrame.unionByName,
        edges,
        _join_within_regions(members, col("node"), similarity),
    )


def _join_within_regions(
    members: DataFrame, label: Column, similarity: Fraction
) -> DataFrame:
    """Self-join each region in one task. ``label`` is a node to which the member is already known to be connected."""

    def join_region(region: pa.Table) -> pa.Table:
        labels = region["label"].to_numpy()
        merged_labels = ShingleSets(region["shingles"], similarity).connect(labels)
        return pa.table(
            {
                "a": labels[merged_labels != labels],
                "b": merged_labels[merged_labels != labels],
            }
        )

    by_region = members.select("region", label.alias("label"), "shingles").groupBy(
        "region"
    )
    return by_region.applyInArrow(join_region, "a bigint, b bigint")


def _assign_to_pivots(
    members: DataFrame, level: int, similarity: Fraction, materialise: Materialiser
) -> DataFrame:
    """Add each member's assigned pivots (``cells``), matching pivots (``linked``) and in-window pivots (``near``)."""
    node_hash = xxhash64("node", lit(level))
    random_pivots = members.groupBy("region", pmod(node_hash, lit(PIVOTS - 1))).agg(
        min_by("node", node_hash).alias("node")
    )
    central_pivots = members.groupBy("region").agg(
        max_by("node", "centrality").alias("node")
    )
    pivot_keys = broadcast_if_small(
        materialise(central_pivots.unionByName(random_pivots.select("region", "node")))
    )
    partition_ids = explode(sequence(lit(0), col("parts") - 1))
    replicated_pivots = members.join(
        pivot_keys, ["region", "node"], "semi"
    ).withColumns({"part": partition_ids, "is_pivot": lit(True)})
    partitioned_members = members.withColumns(
        {"part": pmod(xxhash64(node_hash), "parts"), "is_pivot": lit(False)}
    )

    def compute_assignments(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("node")
        is_pivot = partition["is_pivot"].to_numpy()
        member_rows = np.flatnonzero(~is_pivot)
        pivot_rows = np.flatnonzero(is_pivot)
        distances = ShingleSets(partition["shingles"], similarity).distances(
            member_rows, pivot_rows
        )
        masks = {
            "cells": distances.cells(),
            "linked": distances.linked,
            "near": distances.values <= distances.window,
        }
        assignments = partition.select(_MEMBER_COLUMNS).take(member_rows)
        pivot_nodes = partition["node"].to_numpy()[pivot_rows]
        for name, mask in masks.items():
            row, column = np.nonzero(mask)
            assignments = assignments.append_column(
                name, list_array(pivot_nodes[column], row, len(member_rows))
            )
        return assignments

    return (
        partitioned_members.unionByName(replicated_pivots)
        .groupBy("region", "part")
        .applyInArrow(compute_assignments, _PIVOT_ASSIGNMENT_SCHEMA)
    )


def _plan_splits(assignments: DataFrame) -> DataFrame:
    """Return each region's ``hub`` and ``pairs_in_cells``, the number of ordered pairs left to compare after a split."""
    pivot = explode(array_union("cells", "linked")).alias("pivot")
    count_columns = [
        count_if(array_contains(name, col("pivot"))).alias(name)
        for name in ("cells", "linked")
    ]
    pivot_counts = (
        assignments.select("region", "cells", "linked", pivot)
        .groupBy("region", "pivot")
        .agg(*count_columns)
    )
    hub = max_by("pivot", "linked")
    n_pairs = F.sum(F.pow("cells", 2))
    return pivot_counts.groupBy("region").agg(
        hub.alias("hub"), n_pairs.alias("pairs_in_cells")
    )


def _join_around_hubs(
    members: DataFrame, similarity: Fraction, capacity: int, materialise: Materialiser
) -> DataFrame:
    """Run a tiled join on unsplittable regions. Chunks are numbered by distance band from the hub: core, window, far."""
    in_core = array_contains("linked", col("hub"))
    is_near = array_contains("near", col("hub"))
    bands = {"core": in_core, "window": is_near & ~in_core, "far": ~is_near}
    chunk_counts = [
        _chunk_count(when(in_band, _member_weight()).otherwise(0), capacity / 2).alias(
            name
        )
        for name, in_band in bands.items()
    ]
    with_chunk_counts = members.join(
        broadcast_if_small(materialise(members.groupBy("region").agg(*chunk_counts))),
        "region",
    )

    core_chunks = col("core")
    window_chunks = col("window")
    far_chunks = col("far")
    node_hash = xxhash64("node")
    chunk_id = (
        when(in_core, pmod(node_hash, core_chunks))
        .when(is_near, core_chunks + pmod(node_hash, window_chunks))
        .otherwise(core_chunks + window_chunks + pmod(node_hash, far_chunks))
    )
    first_partner = when(bands["window"], 0).otherwise(core_chunks)
    last_partner = (
        core_chunks + window_chunks + when(in_core, 0).otherwise(far_chunks) - 1
    )
    paired = with_chunk_counts.withColumn(
        "partner",
        explode(
            when(first_partner <= last_partner, sequence(first_partner, last_partner))
        ),
    )
    tiles = paired.withColumn(
        "region",
        xxhash64("region", least(chunk_id, "partner"), greatest(chunk_id, "partner")),
    )

    hub_edges = members.filter(in_core).select(
        col("node").alias("a"), col("hub").alias("b")
    )
    return hub_edges.unionByName(
        _join_within_regions(
            tiles, when(in_core, col("hub")).otherwise(col("node")), similarity
        )
    )


def _member_weight() -> Column:
    return col("n_shingles") + _MEMBER_OVERHEAD


def _chunk_count(weight: Column, capacity: float) -> Column:
    return ceil(F.sum(weight) / capacity)
