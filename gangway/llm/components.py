"""Distributed connected components in Spark, using local contraction (Łącki et al., 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from gangway.llm.frames import Materialiser, broadcast_if_small


def connected_components(edges: DataFrame, materialise: Materialiser) -> DataFrame:
    """Map each ``node`` of the edge list (``a``, ``b``) to a ``group``, the representative node of its component.

    Each iteration merges every node into the lowest-ranked node among itself and its neighbours. After the first
    iteration the ranking is pseudo-random, so even a long path contracts in a logarithmic number of iterations. The
    edges of high-degree nodes are combined map-side.
    """
    mappings = []
    edges = materialise(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select(
            "node", explode(array("a", "b")).alias("neighbour")
        )
        rank = (
            xxhash64("neighbour", lit(len(mappings))) if mappings else col("neighbour")
        )
        mappings.append(
            materialise(
                neighbours.groupBy("node").agg(min_by("neighbour", rank).alias("group"))
            )
        )
        mapping = broadcast_if_small(mappings[-1])
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .withColumn(endpoint, col("merged"))
                .drop("merged")
            )
        edges = materialise(
            edges.filter("a != b")
            .select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = previous_mapping.join(
            broadcast_if_small(components).toDF("group", "merged"), "group", "left"
        )
        components = materialise(
            joined.select("node", coalesce("merged", "group").alias("group"))
        )
    return components
