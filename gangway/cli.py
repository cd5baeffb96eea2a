"""The ``gangway`` command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gangway.models.candidates import TREE_BINS, Boosting, Forest, Logistic
from gangway.models.store import load_model
from gangway.operators.requests import FORM_FIELDS, Form
from gangway.operators.splitting import NUM_FOLDS
from gangway.plans import (
    evaluation,
    exploration,
    fitting,
    ingestion,
    preparation,
    scoring,
    training,
)
from gangway.runtime import build_session
from gangway.sources import splits, tables
from gangway.sources.passenger_lists import import_passengers, read_passengers
from gangway.storage import scratch_table
from gangway.streaming.manifests import start_manifest_scoring
from gangway.streaming.monitoring import start_running_metrics
from gangway.streaming.requests import (
    start_answering,
    start_hourly_verdicts,
    start_latest_verdicts,
)

# The streaming jobs that apply a model, each with the schema of the files that it reads.
_SCORING_STREAMS = {
    "answers": (start_answering, tables.REQUEST_SCHEMA),
    "latest-verdicts": (start_latest_verdicts, tables.REQUEST_SCHEMA),
    "hourly-verdicts": (start_hourly_verdicts, tables.REQUEST_SCHEMA),
    "manifests": (start_manifest_scoring, tables.MANIFEST_LINE_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gangway").setLevel(logging.INFO)
    arguments.handler(build_session(arguments.master), arguments)


def get_data_dir_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that need nothing but a data folder, by name."""

    def needs_only_a_folder(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [each.name for each in parameters if each.default is each.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in (
            ingestion,
            exploration,
            preparation,
            fitting,
            training,
            scoring,
            evaluation,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and needs_only_a_folder(function)
    }


def _acquire(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reuse the stored train and test splits, or build them from the first available source."""
    choices = (
        (
            partial(splits.downloaded_source, multi_line=arguments.multi_line),
            arguments.download,
        ),
        (splits.bundled_source, arguments.bundled),
    )
    sources = [source(value) for source, value in choices if value]
    ingestion.count_split_rows(
        splits.load_splits(spark, arguments.out_dir, sources)
    ).show()


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compare the three candidates, then save and evaluate the best."""
    _run_training(spark, arguments, arguments.out_dir).show()


def _run_training(
    spark: SparkSession, arguments: argparse.Namespace, out_dir: str
) -> DataFrame:
    if not arguments.train:
        raise SystemExit(
            f"{out_dir} holds no model yet, so --train must name a list to learn from"
        )
    forest = Forest(arguments.trees, bins=arguments.bins)
    boosting = Boosting(arguments.stages, bins=arguments.bins)
    # Training scans its input several times, so a list is parsed once beforehand.
    with ExitStack() as stack:

        def parsed(side: str, path: str) -> DataFrame:
            quarantine = f"{out_dir}/quarantine/{side}_records"
            return stack.enter_context(
                scratch_table(
                    read_passengers(spark, path, quarantine, arguments.multi_line)
                )
            )

        train = parsed("train", arguments.train)
        test = parsed("test", arguments.test) if arguments.test else None
        return training.run_training(
            train, test, out_dir, [forest, boosting, Logistic()], arguments.folds
        )


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a raw passenger list with a trained model."""
    model = load_model(spark, arguments.model)
    quarantine = f"{arguments.out_dir}/quarantine/records"
    scored = model.score_passengers(
        read_passengers(spark, arguments.passengers, quarantine, arguments.multi_line)
    )
    tables.store_table(scored, f"{arguments.out_dir}/predictions")


def _answer(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Answer one form with the model in the output folder, which the first launch trains."""
    form = Form(*(getattr(arguments, field) for field in Form._fields))
    training.score_form(
        spark, form, arguments.out_dir, partial(_run_training, spark, arguments)
    ).show(vertical=True)


def _answer_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Answer a table of form requests with a trained model."""
    answers = scoring.build_responses(
        load_model(spark, arguments.model), spark.read.parquet(arguments.requests)
    )
    tables.store_table(answers, f"{arguments.out_dir}/answers")


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply a trained model to the Parquet files that arrive in a folder."""
    start, schema = _SCORING_STREAMS[arguments.job]
    arrivals = tables.read_parquet_stream(
        spark, arguments.inbox, schema, arguments.max_bytes_per_batch
    )
    _await_query(
        start(arrivals, load_model(spark, arguments.model), arguments.out_dir),
        arguments.once,
    )


def _monitor(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep each model's quality measures up to date from the labelled predictions that arrive in a folder."""
    schema = tables.HOLDOUT_PREDICTION_SCHEMA
    arrivals = tables.read_parquet_stream(
        spark, arguments.inbox, schema, arguments.max_bytes_per_batch
    )
    _await_query(start_running_metrics(arrivals, arguments.out_dir), arguments.once)


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store a CSV or Parquet passenger list as a table of a data folder."""
    name = f"passengers_{arguments.side}"
    target = tables.table_path(arguments.data_dir, name)
    quarantine = f"{arguments.data_dir}/quarantine/{name}"
    import_passengers(spark, arguments.source, target, quarantine, arguments.multi_line)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job on the tables of a data folder."""
    job = get_data_dir_jobs()[arguments.job]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, arguments.data_dir, out_dir=arguments.out_dir)
    elif arguments.out_dir:
        result = tables.store_table(
            job(spark, arguments.data_dir), f"{arguments.out_dir}/{arguments.job}"
        )
    else:
        result = job(spark, arguments.data_dir)
    result.show(truncate=40)


def _await_query(query: StreamingQuery, once: bool) -> None:
    try:
        if once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gangway", description="Passenger survival analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if not the one of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        layout = argparse.RawDescriptionHelpFormatter
        added = commands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=layout,
        )
        added.set_defaults(handler=handler)
        return added

    acquire = command("acquire", _acquire)
    acquire.add_argument(
        "--download", help="first choice: a passenger list in CSV or Parquet"
    )
    acquire.add_argument(
        "--bundled", help="second choice: a Parquet table of manifest lines"
    )

    train = command("train", _train)
    train.add_argument("train", help="a labelled passenger list in CSV or Parquet")
    train.add_argument(
        "test",
        nargs="?",
        help="the holdout; without labels, a fifth of the training rows is used",
    )

    answer = command("answer", _answer)
    for field, default in Form._field_defaults.items():
        domain = FORM_FIELDS[field]
        allowed = (
            {"choices": list(domain)}
            if isinstance(domain, dict)
            else {"help": "from {} to {}".format(*domain)}
        )
        answer.add_argument(
            f"--{field}", type=type(default), default=default, **allowed
        )
    answer.add_argument(
        "--train",
        help="the labelled passenger list to learn from, if there is no model yet",
    )
    answer.add_argument("--test", help="the holdout for that training")

    for fitting_command in (train, answer):
        fitting_command.add_argument(
            "--trees", type=int, default=Forest.trees, help="size of the forest"
        )
        fitting_command.add_argument(
            "--stages",
            type=int,
            default=Boosting.stages,
            help="number of boosted trees",
        )
        fitting_command.add_argument(
            "--bins",
            type=int,
            default=TREE_BINS,
            help="bins per feature in tree models",
        )
        fitting_command.add_argument(
            "--folds",
            type=int,
            default=NUM_FOLDS,
            help="number of cross-validation folds",
        )

    predict = command("predict", _predict)
    predict.add_argument("passengers", help="a passenger list in CSV or Parquet")
    answer_table = command("answer-table", _answer_table)
    answer_table.add_argument("requests", help="a Parquet table of requests")
    stream = command("stream", _stream)
    stream.add_argument("job", choices=_SCORING_STREAMS)
    monitor = command("monitor", _monitor)

    for streaming in (stream, monitor):
        streaming.add_argument("inbox", help="the folder to watch")
        streaming.add_argument(
            "--once", action="store_true", help="stop when nothing is left to process"
        )
        streaming.add_argument(
            "--max-bytes-per-batch",
            type=int,
            help="work off a backlog in batches of this size",
        )
    for scoring_command in (predict, answer_table, stream):
        scoring_command.add_argument(
            "--model", required=True, help="the folder 'model' of a training run"
        )
    for writing in (acquire, train, predict, answer, answer_table, stream, monitor):
        writing.add_argument(
            "--out-dir", required=True, help="outputs go to sub-folders of this folder"
        )

    importing = command("import", _import)
    importing.add_argument("source", help="a passenger list in CSV or Parquet")
    importing.add_argument("data_dir", help="the data folder")
    importing.add_argument(
        "--side", choices=("train", "test", "unlabeled"), default="train"
    )
    for reading in (acquire, train, answer, predict, importing):
        reading.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )

    run = command("run", _run)
    run.add_argument(
        "job", choices=get_data_dir_jobs(), metavar="job", help="one of the jobs below"
    )
    run.add_argument("data_dir", help="the data folder")
    run.add_argument("--out-dir", help="outputs go to sub-folders of this folder")
    run.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in get_data_dir_jobs().items()
    )
    return parser
