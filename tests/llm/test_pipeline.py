"""Tests for the corpus pipeline stages, using injected documents and edge-case rows."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_bad_documents_are_dropped_at_expected_stage_and_clean_ones_are_retained(
    spark, small_dir, tmp_path
):
    table_names = ("documents", "labels", "benchmark")
    documents_pdf, labels_pdf, benchmark_pdf = (
        pd.read_parquet(Path(small_dir, f"{name}.parquet")) for name in table_names
    )
    high_quality_texts = (
        documents_pdf.merge(labels_pdf)
        .query("quality == 1 and n_chars > 2000")
        .drop_duplicates("lang")["text"]
    )
    # Reverse the word order to get synthetic texts that still look high quality but share no passage with the corpus.
    first, second, third = (
        " ".join(reversed(text.split(" "))) for text in high_quality_texts[:3]
    )
    passage = " ".join(first.split()[20:90])
    injected_texts = {
        5000: first,
        5001: first.upper().replace(" ", "!! "),
        5002: first,
        5003: replace_random_words(first, 0, 2),
        5004: f"{second}\n{passage}",
        5005: f"{third} {' '.join(benchmark_pdf['text'][0].split()[:12])}",
    }
    rows = list(documents_pdf.itertuples(index=False))
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        shutil.copy(Path(small_dir, f"{name}.parquet"), tmp_path)

    chunks_pdf = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    stage_outputs = {
        name: pd.read_parquet(tmp_path / "out" / name).set_index("doc_id")
        for name, _ in corpus_pipeline.STAGES
    }
    assert {
        name: sorted(injected_texts.keys() - set(output_pdf.index))
        for name, output_pdf in stage_outputs.items()
    } == {
        "quality": [5001],
        "near_duplicates": [5001, 5002, 5003],
        "repeated_passages": [5001, 5002, 5003],
        "decontamination": [5001, 5002, 5003, 5005],
        "packing": [5001, 5002, 5003, 5005],
    }
    clean_pdf = stage_outputs["decontamination"]
    assert clean_pdf.loc[[5000, 5004], "text"].tolist() == [first, f"{second}\n"]
    assert clean_pdf.loc[5004, "n_chars"] == len(second) + 1
    assert set(chunks_pdf["doc_id"]) == set(clean_pdf.index) and len(
        clean_pdf
    ) > 0.6 * len(documents_pdf)
    assert (chunks_pdf["ids"].map(len) == 4 * chunks_pdf["length"]).all()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, small_dir, name, stage, rows
):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "score", "n_removed"
    )
    result_df = stage(spark, documents_df, small_dir)
    output_rows = result_df.collect()
    if name == "packing":
        assert sum(chunk.start == 0 for chunk in output_rows) == len(rows)
        return
    assert result_df.dtypes == documents_df.dtypes
    assert all(row[:2] in rows and set(row[2:]) == {"extra"} for row in output_rows)
    if name == "quality":
        assert all(row.text.strip() for row in output_rows)
    else:
        assert len(output_rows) == (
            len(set(rows)) if name == "near_duplicates" else len(rows)
        )


def test_drops_document_emptied_by_passage_removal(spark, small_dir):
    text = " ".join(map(str, range(120)))
    documents_df = create_documents_df(
        spark, [(1, text), (2, text[: text.index(" 70")])]
    )
    assert corpus_pipeline.cut_repeated_passages(
        spark, documents_df, small_dir
    ).collect() == [(1, text)]
