"""Tests for the corpus jobs on a data directory, validated against SQL, the tokenizer and held-out labels."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from gangway.llm import jobs, jobs_sql
from tests.llm.corpus import get_tokenizer_path
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
}


def join_with_source_table(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        pd.read_parquet(Path(data_dir, f"{table_name}.parquet")), validate="many_to_one"
    )


def folds(pdf, num_folds):
    return pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(str(get_tokenizer_path())).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, SQL_BY_JOB[job]))


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    pdf = join_with_source_table(
        jobs.document_languages(spark, medium_dir), medium_dir, "documents"
    )
    assert pdf["held_out"].equals(folds(pdf, 4) == 2)
    assert (pdf["lang_pred"] == pdf["lang"])[pdf["held_out"]].mean() > 0.98


def test_quality_per_class_recall_on_held_out_documents(spark, medium_dir):
    pdf = join_with_source_table(
        jobs.quality_scores(spark, medium_dir), medium_dir, "labels"
    )
    assert pdf["held_out"].equals(folds(pdf, 5) == 0)
    assert (pdf["predicted"] == (pdf["score"] >= 0.3)).all()
    held_out_pdf = pdf[pdf["held_out"]]
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() > 0.9


def test_token_counts(spark, medium_dir):
    pdf = join_with_source_table(
        jobs.token_counts(spark, medium_dir), medium_dir, "documents"
    )
    assert pdf["n_tokens"].tolist() == [
        len(ids) for ids in reference_token_ids(pdf["text"])
    ]
    assert pdf["n_bytes"].tolist() == [len(text.encode()) for text in pdf["text"]]
    assert pdf["over_limit"].equals(pdf["n_tokens"] > 1024)


def test_packing_plan_covers_every_token_with_little_padding(spark, medium_dir):
    pdf = join_with_source_table(
        jobs.packing_plan(spark, medium_dir), medium_dir, "documents"
    )
    for chunk, ids in zip(pdf.itertuples(), reference_token_ids(pdf["text"])):
        assert chunk.ids_crc32 == zlib.crc32(
            np.array([*ids, 1], "<u4")[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(ids) + 1
    assert pdf.groupby("doc_id")["length"].transform("sum").equals(pdf["doc_tokens"])
    tokens_per_sequence = pdf.groupby("sequence_id")["length"].sum()
    assert (
        tokens_per_sequence.max() <= 2048 and tokens_per_sequence.mean() > 0.99 * 2048
    )


def test_shard_plan_is_balanced(spark, medium_dir):
    pdf = join_with_source_table(
        jobs.shard_plan(spark, medium_dir), medium_dir, "documents"
    )
    assert pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in pdf["text"]
    ]
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() < pdf["size"].max()


def test_every_page_is_classified(spark, medium_dir):
    pdf = join_with_source_table(
        jobs.url_verdicts(spark, medium_dir), medium_dir, "pages"
    )
    assert len(pdf) == len(pd.read_parquet(Path(medium_dir, "pages.parquet")))
    assert set(pdf["verdict"]) == {"allow", "block"}
    matched_pdf = pdf.dropna(subset="rule")
    assert (
        matched_pdf["rule"]
        .map({rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES})
        .equals(matched_pdf["verdict"])
    )
