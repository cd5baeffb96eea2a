"""Tests for CSV files, manifests and stored splits. All malformed text here is synthetic test data."""

import csv
import logging
import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from gangway.plans import ingestion, ingestion_sql, preparation
from gangway.runtime import create_small_dataframe
from gangway.sources.csv_files import write_and_reload_csv
from gangway.sources.manifests import find_malformed, malformed_lines, parse_lines
from gangway.sources.passenger_lists import import_passengers
from gangway.sources.splits import (
    PassengerSource,
    build_splits,
    downloaded_source,
    load_splits,
)
from gangway.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    snapshot_file_metadata,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def read_csv_rows(directory):
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    rng = random.Random(8)
    tokens = [
        ",",
        '"',
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "NA",
        "\x01",
        "\N{SHIP}",
        "\N{BYTE ORDER MARK}",
    ]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    data = [
        (
            generate_text(),
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300),
            generate_text(),
        )
        for _ in range(5000)
    ]
    df = create_small_dataframe(spark, data, "first string, number double, last string")
    write_and_reload_csv(df.limit(3), str(tmp_path))
    assert Counter(
        collect_sorted_tuples(write_and_reload_csv(df, str(tmp_path)))
    ) == Counter(data)
    stdlib_rows = [
        (row["first"] or None, float(row["number"]), row["last"] or None)
        for row in read_csv_rows(tmp_path)
    ]
    assert Counter(stdlib_rows) == Counter(data)


def test_import_passengers_normalizes_schema_and_adds_surrogate_key(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "Survived,Name,Age,home.dest\n" + '1.0,"A, Mr. B",4,X\n' * 2
    )
    imported_df = import_passengers(
        spark, str(tmp_path / "list.csv"), str(tmp_path / "table")
    )
    expected = {"survived": 1, "full_name": "A, Mr. B", "age": 4.0, "home_dest": "X"}
    assert collect_dicts(imported_df.drop("passenger_id")) == [expected] * 2
    assert imported_df.select("passenger_id").distinct().count() == 2


def test_malformed_lines_include_rejection_reason(spark):
    reasons = {
        '1,1,1,"cut, Mr. short': "broken quoting",
        "1,1,1": "wrong field count",
        "1,1,1,n,male,old,0,0,T,dear,,S": "bad number in age",
        "1,1,9999999999,n,male,1,0,0,T,1,,S": "bad number in pclass",
    }
    lines_df = create_small_dataframe(
        spark,
        [(line,) for line in [*reasons, None, "", "PassengerId,x"]],
        "line_text string",
    )
    assert dict(collect_sorted_tuples(find_malformed(lines_df))) == reasons


def test_every_manifest_line_is_either_stored_or_quarantined(
    spark, awkward_dir, tmp_path
):
    stored_df = ingestion.ingest_manifest_csv(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    lines_df = read_table(spark, awkward_dir, "manifest_lines")
    assert_same_rows(quarantined_df, malformed_lines(parse_lines(lines_df)))
    data_lines_df = lines_df.filter(
        "line_text <> '' AND line_text NOT LIKE 'PassengerId,%'"
    )
    assert stored_df.count() + quarantined_df.count() == data_lines_df.count()


def test_every_passenger_is_either_processed_or_quarantined(
    spark, awkward_dir, tmp_path
):
    processed_df = preparation.prepare_processed_table(
        spark, awkward_dir, str(tmp_path)
    ).select("passenger_id")
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "passenger_id"
    )
    source_df = read_table(spark, awkward_dir, "passengers_train").select(
        "passenger_id"
    )
    assert_same_rows(processed_df.union(quarantined_df), source_df)


def test_acquired_splits_contain_all_labelled_rows_in_exact_proportions(
    spark, data_dir, tmp_path
):
    splits_df = ingestion.acquire_splits(spark, data_dir, str(tmp_path))
    labelled_sql = f"FROM ({ingestion_sql.COMPLETED_SOURCE}) WHERE survived IN (0, 1)"
    expected_sql = f"SELECT * REPLACE (survived::INT AS survived) {labelled_sql}"
    assert_same_rows(splits_df.drop("side"), run_sql(data_dir, expected_sql))
    expected_sizes = run_sql(
        data_dir,
        f"WITH population AS ({expected_sql}) FROM ({ingestion_sql.SPLIT_SIZES}) WHERE passengers > 0",
    )
    assert collect_sorted_tuples(
        splits_df.groupBy("side", "survived").count()
    ) == collect_sorted_tuples(expected_sizes)

    quarantined_count = spark.read.parquet(
        str(tmp_path / "quarantine" / "unlabelled_rows")
    ).count()
    assert (
        splits_df.count() + quarantined_count
        == read_table(spark, data_dir, "source_passengers").count()
    )
    for split in ("train", "test"):
        header = next((tmp_path / split).glob("*.csv")).read_text().partition("\n")[0]
        assert header.startswith("Survived,Pclass,Sex,Age,SibSp,Parch,Fare,Embarked,")
        assert header.endswith(",Name,Ticket,Cabin")


def test_complete_splits_are_reused_without_opening_a_source(
    spark, tmp_path, sample_source
):
    built = load_splits(spark, str(tmp_path), [sample_source(891)])
    metadata_before = snapshot_file_metadata(tmp_path)
    reused = load_splits(
        spark,
        str(tmp_path),
        [PassengerSource("unwanted", lambda _: pytest.fail("the source was opened"))],
    )
    assert (built.reused, reused.reused, reused.source_name) == (False, True, "sample")
    assert (reused.train.count(), reused.test.count()) == (712, 179)
    assert snapshot_file_metadata(tmp_path) == metadata_before


CORRUPTION_CASES = {
    "a part is lost": lambda directory: next(
        (directory / "test").glob("*.csv")
    ).unlink(),
    "a part is cut short": lambda directory: next(
        (directory / "train").glob("*.csv")
    ).write_text("Survived,Pcl"),
    "a write was not committed": lambda directory: (
        directory / "train" / "_SUCCESS"
    ).unlink(),
    "the receipt is cut short": lambda directory: (
        directory / "_receipt.json"
    ).write_text('{"par'),
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_corrupt_splits_are_rebuilt_with_identical_rows(
    spark, tmp_path, sample_source, damage
):
    original = load_splits(spark, str(tmp_path), [sample_source(50)])
    expected = collect_sorted_tuples(original.train), collect_sorted_tuples(
        original.test
    )
    old_part_files = set(tmp_path.glob("*/*.csv"))
    CORRUPTION_CASES[damage](tmp_path)
    rebuilt = load_splits(spark, str(tmp_path), [sample_source(50)])
    assert not rebuilt.reused
    assert old_part_files.isdisjoint(tmp_path.glob("*/*.csv"))
    assert (
        collect_sorted_tuples(rebuilt.train),
        collect_sorted_tuples(rebuilt.test),
    ) == expected


def test_unavailable_sources_are_logged_and_skipped(
    spark, tmp_path, sample_source, caplog
):
    (tmp_path / "garbage.parquet").write_text("not Parquet at all")
    unavailable = [
        downloaded_source(str(tmp_path / name))
        for name in ("absent.csv", "garbage.parquet")
    ]
    with pytest.raises(FileNotFoundError):
        build_splits(spark, str(tmp_path / "splits"), unavailable)
    caplog.clear()
    with caplog.at_level(logging.WARNING):
        splits = build_splits(
            spark, str(tmp_path / "splits"), [*unavailable, sample_source(20)]
        )
    assert splits.source_name == "sample"
    assert caplog.text.count("'download' is unavailable") == 2


@pytest.mark.parametrize(
    "content",
    ["", "<p>Not found\n", "Name,Sex\nAnn,female\n", "Survived,Sex\nyes,male\n"],
)
def test_unreadable_download_falls_back_to_next_source(
    spark, tmp_path, sample_source, content
):
    (tmp_path / "list.csv").write_text(content)
    sources = [downloaded_source(str(tmp_path / "list.csv")), sample_source(5)]
    assert (
        build_splits(spark, str(tmp_path / "splits"), sources).source_name == "sample"
    )


def test_malformed_record_in_download_is_quarantined(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "Survived,Sex,Age\n1,female,old\n" + "0,male,30\n" * 5
    )
    splits = build_splits(
        spark, str(tmp_path / "splits"), [downloaded_source(str(tmp_path / "list.csv"))]
    )
    assert (splits.train.count(), splits.test.count()) == (4, 1)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "splits" / "quarantine" / "malformed_lines")
    )
    assert collect_sorted_tuples(quarantined_df) == [
        ("list.csv", "number", "1,female,old")
    ]


def test_storage_error_is_not_treated_as_missing_source(
    spark, tmp_path, sample_source, monkeypatch
):
    def raise_timeout(*_):
        raise AnalysisException("the storage did not answer")

    monkeypatch.setattr(DataFrameReader, "parquet", raise_timeout)
    with pytest.raises(AnalysisException, match="did not answer"):
        build_splits(
            spark,
            str(tmp_path / "splits"),
            [downloaded_source(str(tmp_path)), sample_source(5)],
        )
