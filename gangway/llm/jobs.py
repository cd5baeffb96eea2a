"""Jobs that run the corpus operators on the full tables of a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). These jobs report per-row results, with digests
in place of texts and token ids; the operators themselves return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from gangway.llm.decontamination import measure_contamination
from gangway.llm.language import LanguageModel
from gangway.llm.near_duplicates import group_near_duplicates
from gangway.llm.packing import cut_pieces, pack_pieces
from gangway.llm.quality import QualityModel
from gangway.llm.search import PivotIndex, quantise
from gangway.llm.sharding import assign_shards, record_size
from gangway.llm.substrings import remove_repeated_passages
from gangway.llm.tokens import count_tokens
from gangway.llm.urls import ALLOW, BLOCK, Rule, classify_pages
from gangway.sources.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
CONTEXT_TOKENS = 1024
SHARDS = 40
MIN_QUALITY = 0.3

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding in the full table, by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are ``held_out`` from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, with a digest of the matching item ids."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the 1,024-token context length."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(_text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_similarity=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the reputation of its host."""
    classified = classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. Only checksums of the token ids are shuffled."""
    chunks = cut_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to forty shards. The strategy (``law``) is to balance bytes, so ``grown_shard`` is null."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(records, SHARDS, col("size")).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. A fifth are ``held_out`` from training to measure accuracy."""
    scored = fit_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model to the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier fifty-word windows, with a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalised_text = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to this fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
