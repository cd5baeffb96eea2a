"""Read external passenger data and normalize it to the column names and types used by the jobs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gangway.functions.names import placeholder_name
from gangway.operators.keys import keyed_table
from gangway.operators.layout import blanks_to_null, ensure_columns, rename_columns
from gangway.passengers import (
    COLUMN_TYPES,
    CSV_HEADERS,
    EXTRA_HEADERS,
    EXTRA_TYPES,
    KEY,
)
from gangway.sources.foreign_csv import (
    select_rejected_records,
    read_csv,
    select_valid_records,
)
from gangway.sources.tables import store_table
from gangway.storage import exists

logger = logging.getLogger(__name__)

_HEADER_TO_COLUMN = {
    header: column for column, header in CSV_HEADERS.items()
} | EXTRA_HEADERS


class InvalidPassengerDataError(ValueError):
    """Raised when a path does not contain valid passenger data. Unlike a storage failure, this is not transient."""


class PassengerReadResult(NamedTuple):
    """Passenger records and, for sources that require parsing, the malformed records with their rejection reasons."""

    passengers: DataFrame
    malformed: DataFrame | None = None


def read_passenger_records(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read passenger CSV files with :func:`read_csv`. Headers may be column names or aliases such as ``SibSp``."""
    return read_csv(
        spark,
        path,
        COLUMN_TYPES | EXTRA_TYPES,
        _HEADER_TO_COLUMN,
        multi_line=multi_line,
    )


def open_passengers(
    spark: SparkSession, path: str, multi_line: bool = False
) -> PassengerReadResult:
    """Read passenger data from a CSV file or a directory of CSV files, falling back to Parquet."""
    if not exists(spark, path if path.endswith(".csv") else f"{path}/*.csv"):
        return PassengerReadResult(rename_headers_to_columns(open_parquet(spark, path)))
    records = read_passenger_records(spark, path, multi_line)
    if COLUMN_TYPES.keys().isdisjoint(records.schema["fields"].dataType.names):
        raise InvalidPassengerDataError(
            f"no file at {path} has the header of a passenger list"
        )
    return PassengerReadResult(
        select_valid_records(records), select_rejected_records(records)
    )


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, distinguishing a missing path and non-Parquet data from other failures."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no passenger list at {path}")
    try:
        return spark.read.parquet(path)
    except (AnalysisException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error) or "is not a Parquet file" in str(
            error
        ):
            raise InvalidPassengerDataError(f"{path} holds no Parquet table") from error
        raise


def read_passengers(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read passenger data and write malformed records to ``quarantine_path``. If it is unset, they raise an error."""
    passengers, malformed_df = open_passengers(spark, path, multi_line)
    if malformed_df is not None:
        if quarantine_path:
            logger.info(
                "%d faulty records are set aside in %s",
                store_table(malformed_df, quarantine_path).count(),
                quarantine_path,
            )
        elif example := malformed_df.first():
            raise ValueError(
                f"{path} needs a quarantine for its faulty records, such as {example}"
            )
    return passengers


def import_passengers(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    quarantine_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Write the result of :func:`read_passengers` to ``target_path`` as Parquet, adding a key column if missing."""
    passengers = read_passengers(spark, source_path, quarantine_path, multi_line)
    if KEY in passengers.columns:
        return store_table(passengers, target_path)
    with keyed_table(passengers, KEY) as keyed_df:
        return store_table(keyed_df, target_path)


def rename_headers_to_columns(df: DataFrame) -> DataFrame:
    """Rename CSV headers, such as ``SibSp``, to their canonical column names."""
    return rename_columns(df, _HEADER_TO_COLUMN)


def rename_columns_to_headers(passengers: DataFrame) -> DataFrame:
    """Rename canonical columns to their CSV headers."""
    return rename_columns(passengers, CSV_HEADERS)


def add_missing_columns(passengers: DataFrame) -> DataFrame:
    """Convert blanks to null and add missing columns: a placeholder name with a matching title, null ticket and cabin."""
    cleaned_df = blanks_to_null(passengers)
    if "full_name" not in cleaned_df.columns:
        age = col("age") if "age" in cleaned_df.columns else lit(None)
        cleaned_df = cleaned_df.withColumn(
            "full_name", placeholder_name(col("sex"), age)
        )
    return ensure_columns(cleaned_df, {"ticket": "string", "cabin": "string"})
