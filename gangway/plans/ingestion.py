"""Passenger ingestion and export jobs: manifests, CSV exports and persisted train/test splits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from gangway.operators.inference import infer_types
from gangway.operators.layout import union_tables
from gangway.passengers import COLUMN_TYPES, LABEL, LABEL_VALUES, MANIFEST_FIELDS
from gangway.runtime import run_concurrently
from gangway.sources.csv_files import write_and_reload_csv
from gangway.sources.foreign_csv import (
    select_rejected_records,
    read_csv,
    select_valid_records,
)
from gangway.sources.manifests import (
    find_malformed,
    parse_manifest_passengers,
    select_valid_lines,
    split_lines,
)
from gangway.sources.passenger_lists import (
    add_missing_columns,
    rename_headers_to_columns,
    read_passenger_records,
    rename_columns_to_headers,
)
from gangway.sources.splits import (
    PassengerSource,
    Splits,
    build_splits,
    bundled_source,
    downloaded_source,
)
from gangway.sources.tables import read_table, store_table, table_path
from gangway.storage import new_scratch_path, output_path, scratch_table


def get_passenger_sources(
    data_dir: str, download: str = "source_passengers"
) -> list[PassengerSource]:
    """Return a data directory's sources in priority order: the table named by ``download``, then the manifests."""
    return [
        downloaded_source(table_path(data_dir, download)),
        bundled_source(table_path(data_dir, "manifest_lines")),
    ]


def count_split_rows(splits: Splits) -> DataFrame:
    """Count the stored passengers per split and label, including zero counts."""
    label_counts = array(
        *(
            struct(
                lit(label).alias(LABEL),
                count_if(col(LABEL) == label).alias("passengers"),
            )
            for label in LABEL_VALUES
        )
    )
    split_dfs = {"train": splits.train, "test": splits.test}
    counts_by_split = {
        split: df.agg(label_counts.alias("sizes")).select(inline("sizes"))
        for split, df in split_dfs.items()
    }
    return union_tables(counts_by_split, "side")


def complete_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert blanks in the downloaded dataset to nulls and add the missing name, ticket and cabin columns."""
    return add_missing_columns(read_table(spark, data_dir, "source_passengers"))


def acquire_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the downloaded dataset as stratified train/test CSV splits and return their union, tagged by ``side``."""
    splits = build_splits(
        spark,
        out_dir or new_scratch_path(spark, "splits"),
        get_passenger_sources(data_dir),
    )
    return union_tables({"train": splits.train, "test": splits.test}, "side")


def acquire_from_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write splits of the ``download`` table, falling back to the manifests if it is missing, and return row counts."""
    splits = build_splits(
        spark,
        out_dir or new_scratch_path(spark, "splits"),
        get_passenger_sources(data_dir, "download"),
    )
    return count_split_rows(splits).select(
        "side", LABEL, lit(splits.source_name).alias("source_name"), "passengers"
    )


def ingest_manifest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the manifests into the typed ``passengers`` table and write malformed lines to ``quarantine``."""
    out_dir = out_dir or new_scratch_path(spark, "manifests")
    lines = read_table(spark, data_dir, "manifest_lines")
    passengers, _ = run_concurrently(
        spark,
        [
            partial(
                store_table, parse_manifest_passengers(lines), f"{out_dir}/passengers"
            ),
            partial(store_table, find_malformed(lines), f"{out_dir}/quarantine"),
        ],
    )
    return passengers


def import_manifest_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Import CSV files with exactly the manifest's headers, in any order; see :func:`write_and_quarantine_records`."""
    types_by_header = {header: data_type for _, header, data_type in MANIFEST_FIELDS}
    return write_and_quarantine_records(
        read_csv(spark, folder, types_by_header, exact=True), out_dir
    )


def import_passenger_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Import CSV files with differing columns, allowing multiline records; see :func:`write_and_quarantine_records`."""
    return write_and_quarantine_records(
        read_passenger_records(spark, folder, multi_line=True), out_dir
    )


def write_and_quarantine_records(records: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the typed ``passengers`` table with the valid records and ``quarantine`` with the rejected ones.

    Returns the union of both written tables: ``file_name``, ``fault``, ``rejected_text`` and the passenger columns.
    """
    with scratch_table(records) as parsed:
        passengers = store_table(
            rename_headers_to_columns(select_valid_records(parsed, "file_name")),
            f"{out_dir}/passengers",
        )
        quarantine = store_table(
            select_rejected_records(parsed), f"{out_dir}/quarantine"
        )
    return quarantine.unionByName(passengers, allowMissingColumns=True)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each manifest column's data type and return it with the supporting value counts per type."""
    fields = select_valid_lines(
        split_lines(read_table(spark, data_dir, "manifest_lines"))
    ).select(*COLUMN_TYPES)
    return infer_types(rename_columns_to_headers(fields))


def export_passengers_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training set as CSV and read it back, preserving special characters and full numeric precision."""
    return write_and_reload_csv(
        read_table(spark, data_dir, "passengers_train"),
        output_path(spark, out_dir, "export"),
    )
