"""Read external CSV files using each file's own header. Every record is either parsed into typed fields or rejected.

Spark's CSV reader silently applies one file's header to all files, repairs malformed quoting, and pads or truncates
records. This module instead reads the files as splittable text and parses the lines with strict expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from gangway.functions.csv_text import (
    is_fully_parsed,
    parse_as,
    split_fields,
    missing_to_null,
    unquote,
)
from gangway.operators.inference import infer_types
from gangway.operators.joins import join_summary
from gangway.operators.running import exclusive_running_sum
from gangway.runtime import collect_as_arrow, create_small_dataframe
from gangway.storage import checkpointed

MAX_HEADERS = 10_000

# Lines spanned by a quoted field are not merged into one record if their total size exceeds this limit.
MAX_RECORD_BYTES = 2**24

_LINE_ORDER = ("block_start", "line_no")


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    rename: Mapping[str, str] | None = None,
    exact: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Return one row per record: ``file_name`` and either typed ``fields`` or a ``fault`` and the ``rejected_text``.

    A file's first non-empty line is its header. Empty lines and repeats of a valid header are skipped. The schema is
    the union of all valid headers after applying ``rename``. Fields missing from a file and markers such as ``NA``
    become null. Types not declared in ``types`` are inferred, which requires an extra scan.

    ``fault`` is the first failed check among ``header`` (set on every line of a file whose header has malformed quoting
    or duplicate names), ``quoting``, ``field_count`` and ``number``. If ``exact`` is set, a header must contain exactly
    the declared fields, and numbers must be plain digits. A line break ends a record, unless it is inside quotes and
    ``multi_line`` is set.
    """
    types = dict(types or {})
    records_df = (
        _read_multiline_records(spark, path) if multi_line else _read_lines(spark, path)
    ).filter(col("text") != "")
    headers_df = checkpointed(_extract_headers(records_df))
    names_by_header = _parse_headers(headers_df, rename or {})
    if exact:
        names_by_header = {
            header: names
            for header, names in names_by_header.items()
            if set(names) == set(types)
        }
    columns = list(
        types
        if exact
        else dict.fromkeys(name for names in names_by_header.values() for name in names)
    )

    positions = [
        (header, [names.index(name) if name in names else None for name in columns])
        for header, names in names_by_header.items()
    ]
    positions_df = headers_df.join(
        create_small_dataframe(spark, positions, "header string, places array<int>"),
        "header",
        "left",
    )
    is_record = col("places").isNull() | (col("text") != col("header"))
    split_df = _split_records(
        join_summary(records_df, positions_df, ["file"]).filter(is_record), len(columns)
    )

    if undeclared_columns := [
        f"_{index}" for index, name in enumerate(columns) if name not in types
    ]:
        inferred_types = infer_types(
            split_df.filter(col("fault").isNull()).select(*undeclared_columns)
        ).collect()
        types |= {
            columns[int(row.column_name[1:])]: row.inferred_type
            for row in inferred_types
        }
    return _cast_fields(split_df, {name: types[name] for name in columns}, exact)


def select_valid_records(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records, with ``extra_columns`` followed by the flattened ``fields``."""
    return records_df.filter(col("fault").isNull()).select(*extra_columns, "fields.*")


def select_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``fault`` and ``rejected_text`` of each rejected record."""
    return records_df.filter(col("fault").isNotNull()).drop("fields")


def _read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    return spark.read.text(path, lineSep=separator).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("text"),
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as lines, merging those spanned by a quoted field into one record.

    A line with an odd number of quotes opens or closes such a field, so a running count of those lines gives each task
    its record boundaries. Lines stay unmerged if the quote is not closed within ``MAX_RECORD_BYTES``.
    """
    lines_df = _count_quote_toggles(_read_lines(spark, path, "\n"))
    is_fragment = (col("toggles") == 1) | (col("toggles_before") % 2 == 1)

    record_keys = ["file", "record"]
    fragments_df = checkpointed(
        lines_df.filter(is_fragment).withColumn(
            "record", shiftright("toggles_before", 1)
        )
    )
    is_complete = (F.sum("toggles") == 2) & (
        F.sum(octet_length("text") + 1) <= MAX_RECORD_BYTES
    )
    fragments_df = join_summary(
        fragments_df,
        fragments_df.groupBy(*record_keys).agg(is_complete.alias("is_whole")),
        record_keys,
    )
    sorted_lines = sort_array(collect_list(struct(*_LINE_ORDER, "text")))
    start_position = [sorted_lines[0][name].alias(name) for name in _LINE_ORDER]
    merged_df = (
        fragments_df.filter("is_whole")
        .groupBy(*record_keys)
        .agg(*start_position, array_join(sorted_lines["text"], "\n").alias("text"))
    )

    text = when(
        col("text").endswith("\r"), regexp_replace("text", r"\r\z", "")
    ).otherwise(col("text"))
    columns = ["file", *_LINE_ORDER, text.alias("text")]
    record_dfs = (
        lines_df.filter(~is_fragment),
        fragments_df.filter("NOT is_whole"),
        merged_df,
    )
    return reduce(DataFrame.union, (df.select(*columns) for df in record_dfs))


def _count_quote_toggles(lines_df: DataFrame) -> DataFrame:
    """Add ``toggles`` (1 if a line has an odd quote count) and ``toggles_before`` (its exclusive running sum per file).

    A task reads each file block in order, so the lines need no sort or shuffle. Each toggling line is duplicated and
    new row IDs are assigned. The difference between the new and original ID is the task's toggle count so far.
    """
    toggles = (octet_length("text") - octet_length(replace("text", lit('"')))) % 2
    exploded_df = lines_df.withColumn("toggles", toggles).withColumn(
        "copy", explode(sequence(lit(0), "toggles"))
    )
    numbered_df = exploded_df.withColumn(
        "seen", monotonically_increasing_id() - col("line_no")
    )
    counts_df = checkpointed(numbered_df.filter("copy = 0").drop("copy"))

    block_keys = ["file", "block_start"]
    blocks_df = counts_df.groupBy(*block_keys).agg(
        F.sum("toggles").alias("toggles"), F.min("seen").alias("seen")
    )
    offsets_df = blocks_df.select(
        *block_keys,
        (
            exclusive_running_sum("toggles", ["file"], ["block_start"]) - col("seen")
        ).alias("offset"),
    )
    toggles_before = (col("seen") + col("offset")).alias("toggles_before")
    return join_summary(counts_df, offsets_df, block_keys).select(
        *lines_df.columns, "toggles", toggles_before
    )


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return the first record of each file as its ``header``.

    Spark falls back to a sort aggregate when the aggregation buffer holds a string. To avoid sorting all rows, find
    the first record's hash beforehand and aggregate only the records that match it.
    """
    hashed_df = records_df.withColumn("hash", xxhash64("text"))
    block_hashes_df = hashed_df.groupBy("file", "block_start").agg(
        min_by("hash", "line_no").alias("hash")
    )
    header_hashes_df = block_hashes_df.groupBy("file").agg(
        min_by("hash", "block_start").alias("hash")
    )
    candidates_df = join_summary(hashed_df, header_hashes_df, ["file", "hash"])
    return candidates_df.groupBy("file").agg(
        min_by("text", struct(*_LINE_ORDER)).alias("header")
    )


def _parse_headers(
    headers_df: DataFrame, rename: Mapping[str, str]
) -> dict[str, Sequence[str]]:
    """Map each distinct valid header to its field names, in file order. Empty names become ``_c<index>``."""
    fields = split_fields(col("header"))
    distinct_df = (
        headers_df.groupBy("header")
        .agg(F.min("file").alias("file"))
        .filter(is_fully_parsed(fields, col("header")))
    )
    header_table = collect_as_arrow(
        distinct_df.withColumn("names", transform(fields, unquote)),
        "the distinct headers",
        MAX_HEADERS,
    )
    names_by_header = {
        row["header"]: [
            rename.get(name, name) or f"_c{index}"
            for index, name in enumerate(row["names"])
        ]
        for row in header_table.sort_by("file").to_pylist()
    }
    return {
        header: names
        for header, names in names_by_header.items()
        if len(set(names)) == len(names)
    }


def _split_records(records_df: DataFrame, width: int) -> DataFrame:
    """Split each record into string columns named by index, and report any structural error in ``fault``."""
    fields = col("fields")
    positions = col("places")
    error_type = (
        when(positions.isNull(), "header")
        .when(~is_fully_parsed(fields, col("text")), "quoting")
        .when(size(fields) != size(array_compact(positions)), "field_count")
    )
    raw_values = {
        f"_{index}": unquote(get(fields, positions[index])) for index in range(width)
    }
    split_df = records_df.withColumn("fields", split_fields(col("text")))
    split_df = split_df.select(
        "file", "text", _pushdown_barrier(fault=error_type, **raw_values)
    )
    return split_df.withColumns(
        {name: missing_to_null(col(name)) for name in raw_values}
    )


def _cast_fields(
    split_df: DataFrame, types: Mapping[str, str], exact: bool
) -> DataFrame:
    raw_values = {name: col(f"_{index}") for index, name in enumerate(types)}
    typed_values = {
        name: (parse_as if exact else _cast_leniently)(raw_values[name], types[name])
        for name in types
    }
    cast_errors = (
        when(raw_values[name].isNotNull() & typed_values[name].isNull(), "number")
        for name in types
    )
    fields = struct(*(value.alias(name) for name, value in typed_values.items()))
    typed_df = split_df.select(
        "file",
        "text",
        _pushdown_barrier(fault=coalesce("fault", *cast_errors), fields=fields),
    )
    # Spark reports paths as URLs in which "+" is literal, so escape it to keep it from being decoded as a space.
    file_name = url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    )
    is_valid = col("fault").isNull()
    return typed_df.select(
        file_name.alias("file_name"),
        "fault",
        when(~is_valid, col("text")).alias("rejected_text"),
        when(is_valid, col("fields")).alias("fields"),
    )


def _pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a single-row generator so predicate pushdown does not copy their expressions into filters."""
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def _cast_leniently(text: Column, data_type: str) -> Column:
    """Cast text, returning null on failure. Accepts integers like ``1.0``, as many tools write in nullable columns."""
    return (
        regexp_replace(text, r"\.0+\z", "") if data_type in ("int", "bigint") else text
    ).try_cast(data_type)
