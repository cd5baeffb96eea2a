"""Stored train and test splits, built from the first available passenger source."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gangway.functions.numbers import is_binary
from gangway.operators.keys import keyed_table
from gangway.operators.splitting import stratified_split
from gangway.passengers import LABEL
from gangway.runtime import run_concurrently
from gangway.sources.csv_files import read_written_csv, write_csv
from gangway.sources.manifests import find_malformed, parse_manifest_passengers
from gangway.sources.passenger_lists import (
    PassengerReadResult,
    InvalidPassengerDataError,
    add_missing_columns,
    rename_headers_to_columns,
    open_parquet,
    open_passengers,
    rename_columns_to_headers,
)
from gangway.sources.receipts import read_commit_marker, receipted
from gangway.sources.tables import store_table

logger = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "test")
_ROW_KEY = "_row_key"


@dataclass(frozen=True)
class PassengerSource:
    """A named passenger data source, opened only when the splits need to be built."""

    name: str
    open: Callable[[SparkSession], PassengerReadResult]


@dataclass(frozen=True)
class Splits:
    """The train and test splits, their source name, and whether existing output was reused."""

    train: DataFrame
    test: DataFrame
    source_name: str
    reused: bool


def downloaded_source(path: str, multi_line: bool = False) -> PassengerSource:
    """Create a source for labelled data with at least one valid record. Name, ticket and cabin columns are optional."""

    def read_downloaded_data(spark: SparkSession) -> PassengerReadResult:
        passengers, malformed_df = open_passengers(spark, path, multi_line)
        if LABEL not in passengers.columns or (
            malformed_df is not None and passengers.isEmpty()
        ):
            raise InvalidPassengerDataError(f"{path} holds no sound, labelled record")
        return PassengerReadResult(add_missing_columns(passengers), malformed_df)

    return PassengerSource("download", read_downloaded_data)


def bundled_source(path: str) -> PassengerSource:
    """Create a source backed by a Parquet table of manifest lines."""

    def read_bundled_data(spark: SparkSession) -> PassengerReadResult:
        lines = open_parquet(spark, path)
        return PassengerReadResult(
            parse_manifest_passengers(lines), find_malformed(lines)
        )

    return PassengerSource("bundled", read_bundled_data)


def load_splits(
    spark: SparkSession, splits_dir: str, sources: Sequence[PassengerSource]
) -> Splits:
    """Load the splits if both are complete, without modifying them or opening a source. Otherwise rebuild both."""
    marker = read_commit_marker(spark, splits_dir)
    return (
        _read_splits(spark, splits_dir, marker, reused=True)
        if marker
        else build_splits(spark, splits_dir, sources)
    )


def build_splits(
    spark: SparkSession, splits_dir: str, sources: Sequence[PassengerSource]
) -> Splits:
    """Split the first available source into ``train`` and ``test`` CSV directories and read them back.

    Malformed lines and rows without a binary label are written to ``quarantine``. Duplicate rows are preserved.
    """
    source, (passengers, malformed_df) = _open_first_available_source(spark, sources)
    with keyed_table(passengers, _ROW_KEY) as keyed_df:
        unlabelled_df = keyed_df.filter(
            col(LABEL).isNull() | ~is_binary(col(LABEL))
        ).drop(_ROW_KEY)
        write_tasks = [
            partial(
                store_table, unlabelled_df, f"{splits_dir}/quarantine/unlabelled_rows"
            )
        ]
        if malformed_df is not None:
            write_tasks.append(
                partial(
                    store_table,
                    malformed_df,
                    f"{splits_dir}/quarantine/malformed_lines",
                )
            )

        assigned_df = rename_columns_to_headers(
            stratified_split(keyed_df, _ROW_KEY).withColumn(
                LABEL, col(LABEL).cast("int")
            )
        )
        split_dfs = {
            split: assigned_df.filter(col("side") == split).drop("side", _ROW_KEY)
            for split in SPLIT_NAMES
        }
        write_tasks += [
            partial(write_csv, df, f"{splits_dir}/{split}")
            for split, df in split_dfs.items()
        ]
        with receipted(
            spark,
            splits_dir,
            SPLIT_NAMES,
            source=source.name,
            schema=split_dfs["train"].schema.jsonValue(),
        ):
            run_concurrently(spark, write_tasks)
    return _read_splits(
        spark, splits_dir, read_commit_marker(spark, splits_dir), reused=False
    )


def _open_first_available_source(
    spark: SparkSession, sources: Sequence[PassengerSource]
) -> tuple[PassengerSource, PassengerReadResult]:
    for source in sources:
        try:
            return source, source.open(spark)
        except (FileNotFoundError, InvalidPassengerDataError) as error:
            logger.warning(
                "passenger source '%s' is unavailable: %s", source.name, error
            )
    raise FileNotFoundError(
        f"none of the passenger sources {[source.name for source in sources]} is available"
    )


def _read_splits(
    spark: SparkSession, splits_dir: str, marker: dict, reused: bool
) -> Splits:
    schema = StructType.fromJson(marker["schema"])
    train_df, test_df = (
        rename_headers_to_columns(
            read_written_csv(spark, f"{splits_dir}/{split}", schema)
        )
        for split in SPLIT_NAMES
    )
    return Splits(train_df, test_df, marker["source"], reused)
