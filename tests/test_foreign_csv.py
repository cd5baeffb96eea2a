"""Tests for reading external CSV files. The malformed records are synthetic test data."""

import csv
import random
from collections import Counter

import pytest

from gangway.sources import foreign_csv
from gangway.sources.foreign_csv import (
    select_rejected_records,
    read_csv,
    select_valid_records,
)
from gangway.sources.passenger_lists import read_passengers
from tests.support import physical_plan, collect_sorted_tuples

TYPES = {"Name": "string", "Age": "double", "Fare": "double"}


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_schema_is_inferred_from_all_values_and_na_markers_become_null(spark, tmp_path):
    path = write_files(
        tmp_path,
        {"a.csv": 'n,x.y,text,,code\r\n1,2,"a, ""b""",NA,007\r\nN/A,2.5,3,,None\r\n'},
    )
    valid_df = select_valid_records(read_csv(spark, path, {"code": "string"}))
    assert dict(valid_df.dtypes) == {
        "n": "bigint",
        "x.y": "double",
        "text": "string",
        "_c3": "double",
        "code": "string",
    }
    assert collect_sorted_tuples(valid_df) == [
        (1, 2.0, 'a, "b"', None, "007"),
        (None, 2.5, "3", None, None),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_records_are_parsed_with_per_file_header_or_rejected_with_reason(
    spark, tmp_path, multi_line
):
    files = {
        "a.csv": '\ufeffName,Age,Fare\n"unclosed,1,1\nAnn,20,500\n\nName,Age,Fare\nBo,30,8',
        "b 1+%.csv": "\nFare,Name,Age\n500,Cy,2e1\n1,surplus,2,3\n1,short\n1,Di,old\n",
        "fewer.csv": "Name\nEd\n",
        "twice.csv": "Age,Age\n1,2\n",
        "void.csv": "",
    }
    records_df = read_csv(
        spark, write_files(tmp_path, files), TYPES, multi_line=multi_line
    )
    assert collect_sorted_tuples(select_valid_records(records_df)) == [
        ("Ann", 20, 500),
        ("Bo", 30, 8),
        ("Cy", 20, 500),
        ("Ed", None, None),
    ]
    assert collect_sorted_tuples(select_rejected_records(records_df)) == [
        ("a.csv", "quoting", '"unclosed,1,1'),
        ("b 1+%.csv", "field_count", "1,short"),
        ("b 1+%.csv", "field_count", "1,surplus,2,3"),
        ("b 1+%.csv", "number", "1,Di,old"),
        ("twice.csv", "header", "1,2"),
        ("twice.csv", "header", "Age,Age"),
    ]


def test_exact_mode_rejects_mismatched_headers_and_nonstandard_numbers(spark, tmp_path):
    files = {
        "a.csv": '"Age",Fare,Name\r1,2,A\r1e1,2,B\r',
        "b.csv": "name,Age,Fare\nC,1,2\n",
    }
    records_df = read_csv(spark, write_files(tmp_path, files), TYPES, exact=True)
    assert collect_sorted_tuples(select_valid_records(records_df)) == [("A", 1, 2)]
    assert collect_sorted_tuples(
        select_rejected_records(records_df).drop("rejected_text")
    ) == [("a.csv", "number"), *[("b.csv", "header")] * 2]


def test_large_file_is_split_into_partitions_without_shuffle(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "8k")
    path = write_files(
        tmp_path, {"a.csv": "Fare,Age\n" + "".join(f"{i},1\n" for i in range(9000))}
    )
    valid_df = select_valid_records(read_csv(spark, path, TYPES))
    assert sorted(collect_sorted_tuples(valid_df)) == [(i, 1) for i in range(9000)]
    assert "Exchange hashpartitioning" not in physical_plan(valid_df)
    assert valid_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_multiline_records_are_parsed_across_partition_boundaries(
    spark, tmp_path, set_conf, many_slices
):
    set_conf("spark.sql.files.maxPartitionBytes", "2k")
    rng = random.Random(3)
    tokens = ['"', ",", "\n", "\r", "\r\n", " ", "\\", "é"]
    data = [(i, "x" + "".join(rng.choices(tokens, k=6))) for i in range(900)]
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "two\nlines"), *data])
    records_df = read_csv(spark, str(tmp_path), multi_line=True)
    assert Counter(collect_sorted_tuples(records_df.select("fields.*"))) == Counter(
        data
    )


def test_unmatched_quotes_do_not_merge_lines_beyond_max_record_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(foreign_csv, "MAX_RECORD_BYTES", 100)
    path = write_files(
        tmp_path, {"a.csv": 'Name\n"first\n' + "Ann\n" * 50 + '"second\n'}
    )
    records_df = read_csv(spark, path, TYPES, multi_line=True)
    assert Counter(record.fault for record in records_df.collect()) == {
        None: 50,
        "quoting": 2,
    }


def test_malformed_passenger_records_raise_unless_quarantined(spark, tmp_path):
    path = write_files(
        tmp_path,
        {"a.csv": "Name,Age\nAnn,old\nBo,3\n", "b.csv": "age,full_name\n4,Cy\n"},
    )
    with pytest.raises(ValueError, match="Ann,old"):
        read_passengers(spark, path)
    quarantine_path = str(tmp_path / "aside")
    assert collect_sorted_tuples(read_passengers(spark, path, quarantine_path)) == [
        ("Bo", 3),
        ("Cy", 4),
    ]
    assert collect_sorted_tuples(spark.read.parquet(quarantine_path)) == [
        ("a.csv", "number", "Ann,old")
    ]


def test_only_multiline_records_are_shuffled(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "4k")
    lines = "".join(f"Ann,{i}\n" for i in range(9000))
    path = write_files(tmp_path, {"a.csv": f'Name,Age\n"two\nlines",-1\n{lines}'})
    records_df = read_csv(spark, path, TYPES, multi_line=True)
    rows = (
        select_valid_records(records_df)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    input_partitions_df = (
        spark.read.text(path, lineSep="\n")
        .filter("value LIKE 'Ann%'")
        .selectExpr("spark_partition_id()")
    )
    assert [row[:2] for row in rows if row.Name != "Ann"] == [("two\nlines", -1)]
    rows_per_partition = Counter(
        partition_id for name, _, partition_id in rows if name == "Ann"
    )
    assert sorted(rows_per_partition.values()) == sorted(
        Counter(collect_sorted_tuples(input_partitions_df)).values()
    )
