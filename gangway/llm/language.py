"""Language identification with a byte-level CNN, trained on labelled text and applied to full documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    substring,
    when,
)

from gangway.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from gangway.llm.byte_network import PADDING, WINDOW_BYTES, WINDOW_STRIDE, ByteNetwork
from gangway.llm.frames import deterministic_rand
from gangway.llm.workers import apply_text_udf
from gangway.runtime import collect_as_arrow

UNDETERMINED = "und"

MAX_TRAINING_DOCUMENTS = 8000
MAX_LANGUAGES = 1000
WINDOWS_PER_DOCUMENT = 8


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a trained ``network`` and its class labels, ``languages``."""

    languages: Sequence[str]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        filters_per_width: int = 16,
        steps: int = 800,
    ) -> LanguageModel:
        """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

        Training uses a stratified sample of at most ``max_documents`` documents, split equally among the languages,
        with ``WINDOWS_PER_DOCUMENT`` windows taken at pseudo-random offsets in each text.
        """
        labelled = documents.select("doc_id", "text", "lang").filter(
            col("lang").isNotNull() & _has_letter()
        )
        language_counts = collect_as_arrow(
            labelled.groupBy("lang").count(), "the list of languages", MAX_LANGUAGES
        )
        with_counts = labelled.join(
            broadcast(documents.sparkSession.createDataFrame(language_counts)), "lang"
        )
        with_sample_key = with_counts.withColumn(
            "draw",
            deterministic_rand("doc_id", "text") * col("count") * len(language_counts),
        )

        def sample_window(window_index: int) -> Column:
            num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(0))
            start = (deterministic_rand("draw", lit(window_index)) * num_offsets).cast(
                "int"
            )
            return substring(col("text").cast("binary"), start + 1, WINDOW_BYTES)

        windows = array(*map(sample_window, range(WINDOWS_PER_DOCUMENT))).alias(
            "windows"
        )
        candidates = with_sample_key.filter(col("draw") < max_documents).select(
            "draw", "lang", windows
        )
        sample = candidates.orderBy("draw", "lang").limit(max_documents).toArrow()

        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        network = ByteNetwork(len(languages), filters_per_width)
        if len(languages) > 1:
            data, offsets = flatten_bytes(sample["windows"].combine_chunks().flatten())
            network.fit(
                _extract_byte_windows(data, offsets[:-1], offsets[1:]),
                np.repeat(labels, WINDOWS_PER_DOCUMENT),
                steps,
            )
        return cls(languages.tolist(), network)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

        Probabilities are averaged over all windows of a text, weighted by byte count; ties go to the language that
        sorts first. A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
        model had no training data.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )
        prediction = apply_text_udf(
            documents.sparkSession,
            self._likeliest,
            "language string, score double",
            "text",
        )
        return documents.withColumns(
            {
                "lang_pred": when(_has_letter(), prediction["language"]).otherwise(
                    UNDETERMINED
                ),
                "score": when(_has_letter(), prediction["score"]).otherwise(0.0),
            }
        )

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        window_counts = np.maximum(-(-np.diff(offsets) // WINDOW_STRIDE), 1)
        row_indices = parent_indices(window_counts)
        starts = offsets[row_indices] + concat_ranges(0, window_counts) * WINDOW_STRIDE
        text_ends = offsets[row_indices + 1]
        weights = np.clip(text_ends - starts, 1, WINDOW_STRIDE)[:, None]
        weighted_probs = (
            self.network.probabilities(_extract_byte_windows(data, starts, text_ends))
            * weights
        )
        scores = np.add.reduceat(weighted_probs, counts_to_offsets(window_counts)[:-1])
        language = pa.array(self.languages).take(scores.argmax(axis=1))
        return struct_array(
            language=language, score=scores.max(axis=1) / scores.sum(axis=1)
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ].astype(np.uint16)
    windows[np.arange(WINDOW_BYTES) >= (text_ends - starts)[:, None]] = PADDING
    return windows
