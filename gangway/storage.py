"""Shared storage for intermediate results that must survive executor loss.

Files are accessed through the Hadoop FileSystem API, so paths can point to any storage that Spark can read.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure that checkpoints are switched on.

    Only a local session may leave the setting out: a temporary folder is not shared between machines.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gangway-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path in shared storage."""
    return f"{ensure_checkpoint_dir(spark)}/gangway/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return a subdirectory that can be overwritten without affecting the rest of ``out_dir``, or a scratch path if unset."""
    return f"{out_dir}/{name}" if out_dir else new_scratch_path(spark, name)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. Useful for aggregates that a lazy result still depends on."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique scratch directory in shared storage and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on exit.

    Useful for large tables that are scanned repeatedly. Unlike a cache, it uses no memory and survives executor
    loss, and each scan benefits from column pruning.
    """
    with scratch_folder(rows.sparkSession) as scratch_dir:
        rows.write.parquet(f"{scratch_dir}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))
