"""Tests for bin thresholds on data spread across multiple partitions and Arrow batches."""

import re

from gangway.models.examples import bin_thresholds
from gangway.operators import running
from gangway.storage import checkpointed


def test_bin_thresholds_are_exact_without_exploding_rows(
    spark, set_conf, monkeypatch, capsys
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpointed(df)

    monkeypatch.setattr(running, "checkpointed", explain_and_checkpoint)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(0, 1000, 1, 3).selectExpr(
        "id % 100 AS age", "id % 2 AS sex", "(id - 500) * 0d AS zero"
    )
    expected = {
        "age": [24.500001, 49.500001, 74.500001],
        "sex": [0.500001],
        "zero": [0],
    }
    assert bin_thresholds(df, df.columns, bins=4) == expected
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and not re.search("Expand|Generate", plan)
