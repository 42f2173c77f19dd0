"""A toxicity classifier that is robust to obfuscated spelling.

Each text is first restored by the noisy channel model in ``deobfuscation``. A logistic regression then scores the
restored words by their *stems* (prefixes of several lengths, plus the full word), so that inflected
forms share features. Only the stems most correlated with the toxic label are kept. Scoring is one pass over the
corpus without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, count, desc, explode, sqrt

from hoopledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    run_ids,
    lookup_sorted,
    text_slices,
    unpack,
)
from hoopledger.llm.deobfuscation import Deobfuscator
from hoopledger.llm.learning import (
    SPARSE_ROW_TYPE,
    LogisticRegression,
    SparseRows,
    collect_training_data,
    labelled_sample,
)
from hoopledger.llm.words import TokenizedTexts, tokenize_alphanumeric
from hoopledger.sources.scratch import IntermediateTables

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 12_000

_MAX_SELECTED_STEMS = 1000
_STEM_BYTES = range(3, 11)
# A stem's density is its count per this many words, smoothed by adding the same number to each text's length.
_DENSITY_WORDS = 100
_DENSITY_WEIGHT = 10
_REG_PARAM = 1e-3
_CHUNK_BYTES = 1_000_000


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores documents on their full ``text`` only. Null text is treated as empty; identical texts get equal scores."""

    deobfuscator: Deobfuscator
    stems: np.ndarray
    regression: LogisticRegression

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityClassifier:
        """Fit the deobfuscator on all ``docs``, and the classifier on at most ``max_training_rows`` documents
        labelled 0 or 1 in the ``toxic`` column of ``labels``. With no labelled documents, every score is 0.5.
        """
        deobfuscator = Deobfuscator.fit(docs)
        sample = labelled_sample(
            docs.select("doc_id", "text"), labels, "toxic", max_training_rows
        )
        with IntermediateTables(docs.sparkSession) as tables:
            restored = sample.withColumn("text", deobfuscator.restored("text"))
            restored, metrics = tables.write_measured(
                restored, toxic_share=avg("target")
            )
            stems = _select_predictive_stems(
                restored, metrics["rows"], metrics["toxic_share"] or 0.0
            )

            def featurize(texts: pa.Array) -> pa.Array:
                chunks = text_slices(texts, _CHUNK_BYTES)
                return pa.concat_arrays(
                    [
                        _extract_features(texts[chunk], stems).to_arrow()
                        for chunk in chunks
                    ]
                )

            features, targets = collect_training_data(
                restored, arrow_udf(featurize, SPARSE_ROW_TYPE)("text")
            )
        return cls(
            deobfuscator,
            stems,
            LogisticRegression.fit(
                features, targets, 2 * _MAX_SELECTED_STEMS, _REG_PARAM
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the document is toxic."""
        deobfuscator = self.deobfuscator
        stems = self.stems
        regression = self.regression

        def predict_proba(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                regression.probabilities(_extract_features(restored, stems))
                for restored in deobfuscator.restore(texts)
            ]
            return pa.array(np.concatenate(chunk_scores))

        return docs.withColumn("score", arrow_udf(predict_proba, "double")("text"))


def _select_predictive_stems(
    sample: DataFrame, num_rows: int, toxic_rate: float
) -> np.ndarray:
    """Return the sorted hashes of the stems whose presence correlates most with the toxic label."""
    doc_stems = sample.select(
        "target",
        explode(arrow_udf(_extract_distinct_stems, "array<long>")("text")).alias(
            "stem"
        ),
    )
    doc_freq = count("*")
    correlation = (F.sum("target") - doc_freq * toxic_rate) / sqrt(
        doc_freq * (num_rows + 1 - doc_freq)
    )
    stem_stats = doc_stems.groupBy("stem").agg(
        correlation.alias("correlation"), doc_freq.alias("texts")
    )
    top_stems = (
        stem_stats.filter("texts > 1 AND correlation > 0")
        .orderBy(desc("correlation"), "stem")
        .limit(_MAX_SELECTED_STEMS)
    )
    return np.sort(
        np.array([row.stem for row in top_stems.collect()], np.int64).view(np.uint64)
    )


def _hash_stems(tokens: TokenizedTexts) -> np.ndarray:
    """Return one row of stem hashes per distinct word, with 0 where the word is shorter than the prefix."""
    content, lengths = unpack(tokens.vocabulary, np.uint8)
    starts = lengths_to_offsets(lengths)[:-1]
    prefix_hashes = np.zeros(len(lengths), np.uint64)
    stems = [tokens.vocabulary_hashes()]
    for length in range(1, _STEM_BYTES.stop):
        prefix_hashes = combine_hashes(
            prefix_hashes, content[starts + np.minimum(length, lengths) - 1]
        )
        if length in _STEM_BYTES:
            stems.append(np.where(lengths >= length, prefix_hashes, 0))
    return np.column_stack(stems)


def _count_stems(
    tokens: TokenizedTexts, stems: np.ndarray, selected_stems: np.ndarray
) -> SparseRows:
    """Count the occurrences of each of the ``selected_stems`` per text."""
    matched, indices = lookup_sorted(selected_stems, stems.ravel())
    columns = np.full(stems.size, -1, np.int32)
    columns[matched] = indices
    columns = columns.reshape(stems.shape)
    matched_positions = np.flatnonzero((columns >= 0).any(axis=1)[tokens.codes])
    columns = columns[tokens.codes[matched_positions]]
    text_ids = run_ids(tokens.lengths)[matched_positions[np.nonzero(columns >= 0)[0]]]
    return SparseRows.counting(
        text_ids,
        columns[columns >= 0],
        len(tokens.lengths),
        max(len(selected_stems), 1),
    )


def _extract_distinct_stems(texts: pa.Array) -> pa.Array:
    stem_lists = []
    for chunk in text_slices(texts, _CHUNK_BYTES):
        tokens = tokenize_alphanumeric(texts[chunk])
        stems = _hash_stems(tokens)
        distinct_stems = np.unique(stems[stems != 0])
        counts = _count_stems(tokens, stems, distinct_stems)
        stem_lists.append(
            to_list_array(distinct_stems[counts.columns].view(np.int64), counts.lengths)
        )
    return pa.concat_arrays(stem_lists)


def _extract_features(texts: pa.Array, stems: np.ndarray) -> SparseRows:
    """Build presence and density features per stem. Long texts contain many words by chance, but at low density."""
    tokens = tokenize_alphanumeric(texts)
    counts = _count_stems(tokens, _hash_stems(tokens), stems)
    density = counts.scaled(_DENSITY_WORDS / (tokens.lengths + _DENSITY_WORDS))
    presence = counts.with_values(np.ones(len(counts.values)))
    return presence.beside(
        density.with_values(_DENSITY_WEIGHT * np.tanh(density.values)),
        _MAX_SELECTED_STEMS,
    )
