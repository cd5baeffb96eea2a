"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, struct, when

from gangway.llm.decontamination import drop_contaminated
from gangway.llm.jobs import MIN_QUALITY, fit_quality_model
from gangway.llm.near_duplicates import drop_near_duplicates
from gangway.llm.packing import cut_pieces, pack_pieces
from gangway.llm.substrings import remove_repeated_passages
from gangway.sources.tables import read_table
from gangway.storage import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, dropping null and blank texts. Duplicate rows get the same result."""
    scored_df = fit_quality_model(spark, sf_dir).score(_with_original_row(docs))
    return scored_df.filter(col("score") >= MIN_QUALITY).select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's earliest row and texts without words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, and drop documents that lose all their words.

    If present, ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_repeated_passages(_with_original_row(docs))
    is_intact = col("n_removed") == 0
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Use a generator: a filter would make Spark rewrite each text twice, for the predicate and for the projection.
    rows = when(is_intact, array("original")).when(
        col("n_removed") < col("n_words"), array(updated_row)
    )
    return deduped_df.select(inline(rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids`` and sequence position. Null text is treated as empty."""
    return pack_pieces(cut_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each to ``<out_dir>/<stage>`` as Parquet, and return the final result.

    The stage directories must not already exist. ``out_dir`` defaults to a new path under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original`` so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
