"""End-to-end CLI tests, from data acquisition to streaming inference."""

import re

import pytest

from gangway.cli import get_data_dir_jobs, main
from gangway.operators.metrics import confusion_metrics
from gangway.sources.tables import read_table
from gangway.streaming.sinks import read_result
from tests.support import assert_same_rows


def test_acquire_train_predict_and_answer_end_to_end(spark, small_dir, tmp_path):
    def run_cli(command):
        main([arg.format(out=tmp_path, data=small_dir) for arg in command.split()])

    run_cli(
        "acquire --download {out}/absent.csv --bundled {data}/manifest_lines.parquet --out-dir {out}/splits"
    )
    run_cli(
        "train {out}/splits/train {out}/splits/test --trees 3 --stages 2 --folds 2 --out-dir {out}/run"
    )
    run_cli(
        "predict {data}/passengers_unlabeled.parquet --model {out}/run/model --out-dir {out}"
    )
    predictions_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert (
        predictions_df.count()
        == read_table(spark, small_dir, "passengers_unlabeled").count()
    )

    read_table(spark, small_dir, "score_requests").write.parquet(
        str(tmp_path / "inbox")
    )
    run_cli("answer-table {out}/inbox --model {out}/run/model --out-dir {out}")
    run_cli(
        "stream answers {out}/inbox --once --model {out}/run/model --out-dir {out}/stream"
    )
    assert_same_rows(
        read_result(spark, str(tmp_path / "stream")),
        spark.read.parquet(str(tmp_path / "answers")),
    )


def test_answer_command_trains_on_first_run_and_reuses_model(
    spark, small_dir, tmp_path, capsys
):
    args = [
        "answer",
        "--pclass",
        "1",
        "--sex",
        "Female",
        "--title",
        "Mrs",
        "--out-dir",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="--train"):
        main(args)
    main(
        [
            *args,
            "--train",
            f"{small_dir}/passengers_train.parquet",
            "--trees",
            "2",
            "--stages",
            "2",
            "--folds",
            "2",
        ]
    )
    main(args)
    printed_values = re.findall(
        r"(?:trained|verdict) +\| (\w+)", capsys.readouterr().out
    )
    assert printed_values == ["true", "SURVIVED", "false", "SURVIVED"]


def test_monitoring_covers_all_predictions(spark, small_dir, tmp_path):
    predictions_df = read_table(spark, small_dir, "holdout_predictions")
    predictions_df.repartition(2).write.parquet(str(tmp_path / "inbox"))
    main(
        [
            "monitor",
            str(tmp_path / "inbox"),
            "--once",
            "--max-bytes-per-batch",
            "1",
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        read_result(spark, str(tmp_path)),
        confusion_metrics(predictions_df, ["model_name"]),
    )


@pytest.mark.parametrize("job", ["export_passengers_csv", "first_rows"])
def test_job_preserves_unrelated_files_in_output_dir(spark, small_dir, tmp_path, job):
    (tmp_path / "notes.txt").write_text("keep me")
    main(["run", job, small_dir, "--out-dir", str(tmp_path)])
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert len(list(tmp_path.iterdir())) == 2


def test_csv_without_primary_key_can_be_imported_and_explored(spark, tmp_path, capsys):
    header = "Survived,Pclass,Sex,Age,SibSp,Parch,Fare,Embarked,class,alone,Name,Ticket,Cabin\n"
    lines = [
        f'{n % 2},{n % 3 + 1},male,{n or ""},0,0,{n}.5,S,Third,True,"A, Mr. B",,\n'
        for n in range(12)
    ]
    (tmp_path / "list.csv").write_text(header + "".join(lines))
    main(["import", str(tmp_path / "list.csv"), str(tmp_path / "data")])
    main(
        [
            "run",
            "exploration_report",
            str(tmp_path / "data"),
            "--out-dir",
            str(tmp_path / "report"),
        ]
    )
    assert "survival_by_title" in capsys.readouterr().out
    assert spark.read.parquet(
        str(tmp_path / "data" / "quarantine" / "passengers_train")
    ).isEmpty()
    assert len(list((tmp_path / "report").iterdir())) == 12
    assert (
        spark.read.parquet(str(tmp_path / "report" / "survival_by_title"))
        .first()
        .survival_rate
        == 0.5
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_lines = capsys.readouterr().out.splitlines()
    assert (
        {"roc_auc", "train_select_evaluate"}
        < set(get_data_dir_jobs())
        < set(help_lines)
    )
