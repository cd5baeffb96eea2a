"""Exact top-k inner product search, using a pivot-distance index based on iDistance (Jagadish et al., 2005).

Vectors are keyed by their nearest pivot and their distance from it, then range-partitioned into shards of bounded size.
A query first searches its primary shard, the one covering its own key. Its k-th score there becomes a pruning threshold
(the ``bar`` column), and it is then routed only to shards whose annuli may reach that threshold. Neither the vectors
nor the queries are collected or broadcast.

Vector tables have an integer ``vec_id`` and an integer array ``vector``. Rows with a null id, vector or component are
ignored. Shorter vectors are treated as zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    spark_partition_id,
    transform,
    when,
)

from gangway.llm.annuli import (
    EMPTY_SLOT,
    Annuli,
    Shard,
    choose_pivots,
    to_dense_matrix,
    pivot_distances,
    squared_norms,
)
from gangway.llm.arrays import list_array, struct_array
from gangway.llm.frames import bounded_sample
from gangway.llm.workers import prepare_workers
from gangway.runtime import collect_as_arrow
from gangway.storage import checkpointed

SHARD_COMPONENTS = 2**22
MAX_PIVOTS = 256
# Sample size for fitting the pivots. The choice of pivots affects pruning efficiency, never the results.
SAMPLE_ROWS = 8192

_ROWS_PER_PIVOT = 512
_QUERIES_PER_BLOCK = 512
_BOUNDS_PER_BLOCK = 2**20


def quantise(embedding: str | Column, scale: int = 256) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``. Non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        return when(F.abs(value) < math.inf, floor(value.cast("double") * scale))

    return transform(embedding, quantise_component)


@dataclass(frozen=True)
class PivotIndex:
    """A vector index holding the indexed ``rows``, the ``pivots``, and one annulus per shard and pivot, in key order."""

    rows: DataFrame
    pivots: np.ndarray
    annuli: Annuli
    shard_of_annulus: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int | None = None,
        shard_components: int = SHARD_COMPONENTS,
    ) -> PivotIndex:
        """Build an index over ``vectors``, with at most about ``shard_components`` vector components per shard."""
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        prepare_workers(spark)
        n_vectors, n_dims = valid_vectors.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        sample = to_dense_matrix(
            bounded_sample(valid_vectors, SAMPLE_ROWS).toArrow()["vector"], n_dims
        )
        pivot_vectors = choose_pivots(
            sample, pivots or min(n_vectors // _ROWS_PER_PIVOT + 1, MAX_PIVOTS)
        )

        n_shards = max(
            math.ceil(n_vectors * n_dims / shard_components),
            spark.sparkContext.defaultParallelism,
        )
        partitioned = _add_index_keys(valid_vectors, pivot_vectors).repartitionByRange(
            n_shards, "pivot", "distance", "row_no"
        )
        indexed = checkpointed(partitioned.withColumn("shard", spark_partition_id()))
        annulus_bounds = (
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("norm"),
        )
        # Safe to collect: shards are key ranges, so the row count is at most the number of shards plus pivots.
        shard_stats = collect_as_arrow(
            indexed.groupBy("shard", "pivot").agg(*annulus_bounds),
            "the directory of shards",
        )
        shard_stats = shard_stats.sort_by(
            [("shard", "ascending"), ("pivot", "ascending")]
        )
        annuli = Annuli(*(shard_stats[name].to_numpy() for name in Annuli._fields))
        return cls(indexed, pivot_vectors, annuli, shard_stats["shard"].to_numpy())

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties are broken by the smaller id, and rows with the query's own id are excluded. Inputs are not deduplicated:
        each duplicate vector is a separate match, and each duplicate query gets its own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if not len(self.shard_of_annulus):
            return queries.sparkSession.createDataFrame(
                [], "query_id bigint, rank int, vec_id bigint, score bigint"
            )
        primary_shard = _apply_arrow_udf(
            partial(_find_primary_shards, self.annuli, self.shard_of_annulus),
            "int",
            "pivot",
            "distance",
        )
        keyed_queries = checkpointed(
            _add_index_keys(_filter_valid_vectors(queries), self.pivots).withColumn(
                "shard", primary_shard
            )
        )
        primary_matches = checkpointed(
            self._visit(keyed_queries.withColumn("bar", lit(EMPTY_SLOT)), k)
        )

        thresholds = primary_matches.groupBy("row_no").agg(
            when(count("*") == k, F.min("score")).alias("bar")
        )
        with_thresholds = keyed_queries.join(thresholds, "row_no", "left").withColumn(
            "bar", coalesce("bar", lit(EMPTY_SLOT))
        )
        find_shards = partial(
            _find_candidate_shards, self.pivots, self.annuli, self.shard_of_annulus
        )
        routed_queries = with_thresholds.withColumn(
            "shard",
            explode(
                _apply_arrow_udf(find_shards, "array<int>", "vector", "bar", "shard")
            ),
        )

        rank = row_number().over(
            Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
        )
        ranked = primary_matches.unionByName(self._visit(routed_queries, k)).withColumn(
            "rank", rank
        )
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _visit(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` matches in its ``shard`` that score at least ``bar``. Queries are streamed."""
        combined = self.rows.unionByName(queries, allowMissingColumns=True).withColumn(
            "is_query", col("bar").isNotNull()
        )
        partitioned = combined.repartitionById(
            int(self.shard_of_annulus.max()) + 1, "shard"
        )
        ordered = partitioned.sortWithinPartitions(
            "shard", "is_query", "pivot", "distance"
        )
        result_schema = "row_no bigint, query_id bigint, vec_id bigint, score bigint"
        return ordered.mapInArrow(
            partial(_search_shards, pivots=self.pivots, k=k), result_schema
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("vector").cast("array<bigint>")
    )
    return rows.filter(
        col("id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )


def _apply_arrow_udf(function: partial, result_type: str, *columns: str) -> Column:
    def wrapper(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    return arrow_udf(wrapper, result_type)(*columns)


def _add_index_keys(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    key = _apply_arrow_udf(
        partial(_keys, pivots), "pivot bigint, distance double, norm double", "vector"
    )
    keyed_vectors = vectors.select("id", "vector", key.alias("key")).select(
        "id", "vector", "key.*"
    )
    return checkpointed(
        keyed_vectors.withColumn("row_no", monotonically_increasing_id())
    )


def _keys(pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
    matrix = to_dense_matrix(vectors, pivots.shape[1])
    distances = pivot_distances(pivots, matrix)
    return struct_array(
        pivot=distances.argmin(axis=1),
        distance=distances.min(axis=1),
        norm=squared_norms(matrix),
    )


def _find_primary_shards(
    annuli: Annuli, shards: np.ndarray, pivot: pa.Array, distance: pa.Array
) -> pa.Array:
    stride = annuli.outer.max() + 1
    keys = pivot.to_numpy() * stride + np.minimum(distance.to_numpy(), stride - 1)
    return pa.array(
        shards.take(
            (annuli.pivot * stride + annuli.inner).searchsorted(keys, "right") - 1,
            mode="clip",
        )
    )


def _find_candidate_shards(
    pivots: np.ndarray,
    annuli: Annuli,
    shards: np.ndarray,
    vectors: pa.Array,
    bars: pa.Array,
    homes: pa.Array,
) -> pa.Array:
    shard_ids, shard_starts = np.unique(shards, return_index=True)
    candidate_lists = []
    block_size = max(_BOUNDS_PER_BLOCK // len(shards), 1)
    for rows in (
        slice(start, start + block_size) for start in range(0, len(vectors), block_size)
    ):
        annulus_max_scores = annuli.highest_scores(
            pivots, to_dense_matrix(vectors[rows], pivots.shape[1])
        )
        shard_max_scores = np.maximum.reduceat(annulus_max_scores, shard_starts, axis=1)
        is_candidate = (shard_max_scores >= bars[rows].to_numpy()[:, None]) & (
            shard_ids != homes[rows].to_numpy()[:, None]
        )
        query_indices, shard_indices = np.nonzero(is_candidate)
        candidate_lists.append(
            list_array(shard_ids[shard_indices], query_indices, len(shard_max_scores))
        )
    return pa.concat_arrays(candidate_lists)


def _search_shards(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for (_, is_query), group in groupby(
        _split_batches_by_key(batches), key=itemgetter(0)
    ):
        blocks = map(itemgetter(1), group)
        if not is_query:
            shard = Shard(pa.Table.from_batches(blocks), pivots)
            continue
        for block in blocks:
            # Initialise the top-k slots just below the threshold, with the minimum id so that they win ties.
            # A row can then fill an empty slot if and only if it meets the threshold.
            sentinel_scores = np.maximum(block["bar"].to_numpy() - 1, EMPTY_SLOT)[
                :, None
            ]
            scores = np.repeat(sentinel_scores, k, axis=1)
            ids = np.full((len(block), k), np.iinfo(np.int64).min)
            shard.improve(
                to_dense_matrix(block["vector"], pivots.shape[1]),
                block["id"].to_numpy(),
                scores,
                ids,
            )
            query_indices, slots = np.nonzero(scores > sentinel_scores)
            columns = [
                block["row_no"].take(query_indices),
                block["id"].take(query_indices),
                ids[query_indices, slots],
                scores[query_indices, slots],
            ]
            yield pa.record_batch(columns, ["row_no", "query_id", "vec_id", "score"])


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches into bounded blocks with a single ``(shard, is_query)`` key, and yield ``(key, block)`` pairs."""
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        key_boundaries = np.flatnonzero(np.diff(shard) | np.diff(is_query)) + 1
        starts = np.union1d(
            key_boundaries, np.arange(0, len(batch), _QUERIES_PER_BLOCK)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield (shard[start], is_query[start]), batch[start:end]
