"""End-to-end jobs composed from the sources, operators and models.

A job that takes ``(spark, data_dir)`` reads its input from the directory of Parquet tables described in
:mod:`gangway.sources.tables`. A job that writes output overwrites its own subdirectories of ``out_dir``,
or uses a new directory under ``spark.checkpoint.dir`` if ``out_dir`` is not given.

Each ``*_sql`` module provides plain DuckDB SQL equivalents of the jobs in its sibling module.
"""
