"""Read and write CSV directories in the standard dialect: UTF-8, a header, commas, and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gangway.operators.layout import nan_to_null

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit the size of each file.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, missing: str = "") -> None:
    """Overwrite the CSV directory at ``path``. Nulls, NaN and empty strings are all written as ``missing``."""
    writer = (
        nan_to_null(rows)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    )
    writer.csv(path, lineSep="\n", nullValue=missing, emptyValue=missing)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields become null, and malformed records raise an error."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, lineSep="\n", multiLine=True, mode="FAILFAST")


def write_and_reload_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and read the rows back."""
    write_csv(rows, path)
    return read_written_csv(rows.sparkSession, path, rows.schema)
