"""DataFrame helpers shared by the corpus operators: intermediate tables, size-aware joins and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from gangway.storage import scratch_folder

MAX_BROADCAST_BYTES = 16 * 2**20

KEY_TYPE = "struct<doc_id: bigint, version: bigint>"

_HASH_BUCKETS = 2**40

Materialiser = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that materialises a DataFrame in shared storage. Results are valid until the context exits."""
    with scratch_folder(spark) as folder:
        table_ids = count()

        def materialise(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialise


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same ``doc_id``."""
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the :func:`document_key`, aliased as ``doc``, and the ``text``."""
    return documents.select(document_key().alias("doc"), "text")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of a materialised DataFrame is at most ``MAX_BROADCAST_BYTES``."""
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialised DataFrame and add a broadcast hint if it is small enough.

    A larger one uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``key`` to the first column of a materialised lookup table and add the columns from ``build_columns``.

    ``build_columns`` receives the matched row as a struct, which is null if there is no match.
    """
    existing_columns = {name.lower() for name in rows.columns}
    match_column = next(
        name for suffix in count() if (name := f"found{suffix}") not in existing_columns
    )
    lookup_structs = broadcast_if_small(lookup).select(struct("*").alias(match_column))
    joined = rows.join(
        lookup_structs, key == col(match_column)[lookup.columns[0]], "left"
    )
    return joined.withColumns(build_columns(col(match_column))).drop(match_column)


def filter_by_key(documents: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep (semi join) or drop (anti join) documents whose key is in the ``doc`` column of a materialised table."""
    wrapped = documents.select(struct("*").alias("row"), document_key().alias("doc"))
    return wrapped.join(
        broadcast_if_small(keys.select("doc")), "doc", "semi" if keep else "anti"
    ).select("row.*")


def unnest_row(rows: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace any fields of the same name."""
    passthrough_fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_fields), *result_columns
    )


def deterministic_rand(*columns: str | Column) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1), so that task retries produce the same values."""
    return pmod(xxhash64(*columns), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return a uniform sample of at most ``max_rows`` rows, ordered deterministically by a hash of their content."""
    sample_key = deterministic_rand(*rows.columns)
    return (
        rows.filter(sample_key < max_rows / max(rows.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
