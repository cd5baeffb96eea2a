"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from gangway.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from gangway.llm.crf import LinearChainCRF
from gangway.llm.frames import bounded_sample, deterministic_rand
from gangway.llm.lines import (
    FEATURE_COUNT,
    extract_line_features,
    add_neighbour_features,
)
from gangway.llm.workers import apply_text_udf

MAX_TRAINING_DOCUMENTS = 5000
LINES_PER_DOCUMENT = 24

# Lines inherit their document's label, so the CRF only sees label changes where documents are concatenated.
_DOCUMENTS_PER_CHAIN = 2


@dataclass(frozen=True)
class QualityModel:
    """A CRF fitted on the features of each line and its two neighbours."""

    field: LinearChainCRF

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> QualityModel:
        """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Training samples at most ``max_documents`` documents, and up to ``LINES_PER_DOCUMENT`` consecutive lines from a
        random position in each. Null labels, conflicting labels and blank texts are ignored. With no training data,
        the model predicts a probability of 0.5 for every line.
        """
        valid_labels = labels.filter(
            col("quality").isin(0, 1) & col("doc_id").isNotNull()
        )
        consistent_labels = (
            valid_labels.groupBy("doc_id")
            .agg(avg("quality").alias("quality"))
            .filter(col("quality").isin(0, 1))
        )
        texts = documents.select("doc_id", "text").filter(col("text").rlike(r"\S"))
        labelled_docs = texts.join(
            broadcast(bounded_sample(consistent_labels, max_documents)), "doc_id"
        )
        # Deduplicate by doc_id so that the sample stays within max_documents.
        training_docs = labelled_docs.groupBy("doc_id", "quality").agg(
            F.min("text").alias("text")
        )
        sampled_features = apply_text_udf(
            documents.sparkSession,
            _sample_training_lines,
            "binary",
            "text",
            deterministic_rand("text"),
        )
        sample = (
            training_docs.select(
                deterministic_rand("doc_id").alias("draw"),
                "quality",
                sampled_features.alias("run"),
            )
            .toArrow()
            .sort_by("draw")
        )

        feature_bytes, offsets = flatten_bytes(sample["run"].combine_chunks())
        features = feature_bytes.view(np.float32).reshape(-1, FEATURE_COUNT)
        line_counts = np.diff(offsets) // (FEATURE_COUNT * features.itemsize)
        chain_lengths = np.add.reduceat(
            line_counts, np.arange(0, len(line_counts), _DOCUMENTS_PER_CHAIN)
        )
        line_labels = np.repeat(sample["quality"].to_numpy().astype(int), line_counts)
        return cls(
            LinearChainCRF.fit(
                add_neighbour_features(features, chain_lengths),
                line_labels,
                chain_lengths,
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``line_scores``, the probability that each line of ``text`` is good, and their weighted mean ``score``.

        Lines are weighted by their non-whitespace byte count. Null or blank texts score 0.
        """
        predictions = apply_text_udf(
            documents.sparkSession,
            self._judge,
            "score double, line_scores array<double>",
            "text",
        )
        return documents.withColumns(
            {"score": predictions["score"], "line_scores": predictions["line_scores"]}
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores, _ = self.field.posterior(
            add_neighbour_features(lines.features, lines.counts), lines.counts
        )
        doc_indices = parent_indices(lines.counts)
        doc_scores = np.bincount(doc_indices, line_scores * lines.lengths) / np.maximum(
            np.bincount(doc_indices, lines.lengths), 1
        )
        return struct_array(
            score=np.minimum(doc_scores, 1),
            line_scores=list_array(line_scores, doc_indices, len(texts)),
        )


def _sample_training_lines(texts: pa.Array, draws: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    sample_sizes = np.minimum(lines.counts, LINES_PER_DOCUMENT)
    starts = counts_to_offsets(lines.counts)[:-1] + (
        draws.to_numpy() * (lines.counts - sample_sizes + 1)
    ).astype(int)
    return binary_array(
        lines.features[concat_ranges(starts, sample_sizes)].ravel(),
        counts_to_offsets(sample_sizes) * FEATURE_COUNT,
    )
