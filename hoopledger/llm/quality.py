"""Quality classification using a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Every pair of features interacts through the inner product of their factor vectors, so the model can learn, for example,
that a given fraction of repeated words is normal in a long text but not in a short one. The pairs are never enumerated:

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2

Scoring is therefore linear in a document's feature count, and takes one pass over the corpus with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, asinh, col, lit, pmod
from pyspark.sql.types import NumericType

from hoopledger.llm.arrays import (
    combine_hashes,
    run_ids,
    positions_within_runs,
    run_sums,
    text_slices,
    unpack,
)
from hoopledger.llm.learning import (
    SPARSE_ROW_TYPE,
    SparseRows,
    run_adam,
    collect_training_data,
    labelled_sample,
    prior_log_odds,
    sigmoid,
)
from hoopledger.llm.words import TokenizedTexts, tokenize_whitespace

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 8_000

_WORD_BUCKETS, _METADATA_BUCKETS = 2048, 256
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 6
# Each statistic is encoded as this many ramp features over equal-width bins, so its effect can be piecewise linear.
_NUM_RAMPS = 8
_NUM_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _NUM_STATISTICS * _NUM_RAMPS
_SLICE_BYTES = 2_000_000


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine. ``factors`` has one row per latent dimension and one column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        targets: np.ndarray,
        num_features: int,
        rank: int = 4,
        penalty: float = 1e-4,
        steps: int = 500,
        batch_rows: int = 64,
    ) -> FactorisationMachine:
        """Minimise the mean log loss plus ``penalty`` times half the squared L2 norm of the weights and factors."""
        is_observed = np.bincount(features.columns, minlength=num_features) > 0
        factors = (
            np.random.default_rng(0).normal(0, 0.01, (rank, num_features)) * is_observed
        )
        model = cls(np.array(prior_log_odds(targets)), np.zeros(num_features), factors)

        def compute_gradients(rng: np.random.Generator) -> list[np.ndarray]:
            batch_indices = rng.integers(len(targets), size=batch_rows)
            bias_grad, weight_grad, factor_grad = model.gradients(
                features.take(batch_indices), targets[batch_indices]
            )
            return [
                bias_grad,
                weight_grad + penalty * model.weights,
                factor_grad + penalty * model.factors,
            ]

        if len(targets):
            run_adam(
                [model.bias, model.weights, model.factors],
                compute_gradients,
                steps,
                rate=0.02,
            )
        return model

    def margins(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    def gradients(self, features: SparseRows, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        margins, factor_sums = self._forward(features)
        errors = (sigmoid(margins) - targets) / len(targets)
        num_features = len(self.weights)
        interaction_terms = np.array(
            [
                features.transposed_dot(errors * total, num_features)
                for total in factor_sums
            ]
        )
        self_terms = self.factors * features.with_values(
            features.values**2
        ).transposed_dot(errors, num_features)
        return [
            errors.sum(),
            features.transposed_dot(errors, num_features),
            interaction_terms - self_terms,
        ]

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = np.array([features.dot(dimension) for dimension in self.factors])
        self_terms = features.with_values(features.values**2).dot(
            (self.factors**2).sum(axis=0)
        )
        return (
            self.bias
            + features.dot(self.weights)
            + ((factor_sums**2).sum(axis=0) - self_terms) / 2,
            factor_sums,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the full ``text`` and the ``metadata`` columns.

    Null text is treated as empty, and null metadata as an ordinary category. Identical rows get identical scores.
    """

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    training_rows: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityClassifier:
        """Train on at most ``max_training_rows`` documents that have a ``quality`` of 0 or 1 in ``labels``.

        With no labelled documents, every document scores 0.5.
        """
        inputs = docs.select(
            "doc_id", "text", _metadata_buckets(docs, metadata).alias("buckets")
        )
        features_col = arrow_udf(_packed_features, SPARSE_ROW_TYPE)("text", "buckets")
        features, targets = collect_training_data(
            labelled_sample(inputs, labels, "quality", max_training_rows), features_col
        )
        return cls(
            FactorisationMachine.fit(features, targets, _NUM_FEATURES),
            tuple(metadata),
            len(targets),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the document is high quality."""
        return docs.withColumn("score", self._probability(docs))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving the columns unchanged.

        A classifier fitted with no training rows keeps every row.
        """
        return (
            docs.filter(self._probability(docs) >= threshold)
            if self.training_rows
            else docs
        )

    def _probability(self, docs: DataFrame) -> Column:
        model = self.machine

        def predict_proba(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [
                            model.margins(batch)
                            for batch in _extract_features(texts, buckets)
                        ]
                    )
                )
            )

        return arrow_udf(predict_proba, "double")(
            "text", _metadata_buckets(docs, self.metadata)
        )


def _metadata_buckets(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each column to one feature bucket, binning numeric values by order of magnitude first."""

    def to_category(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return F.round(asinh(name)) if is_numeric else col(name)

    buckets = (
        pmod(F.hash(lit(name), to_category(name)), _METADATA_BUCKETS)
        for name in column_names
    )
    return array(*buckets).cast("array<int>")


def _packed_features(texts: pa.Array, buckets: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [batch.to_arrow() for batch in _extract_features(texts, buckets)]
    )


def _extract_features(texts: pa.Array, buckets: pa.Array) -> Iterator[SparseRows]:
    for chunk in text_slices(texts, _SLICE_BYTES):
        words = tokenize_whitespace(texts[chunk])
        num_rows = len(words.lengths)
        hashes = words.hashes()
        word_counts = SparseRows.counting(
            run_ids(words.lengths), hashes % _WORD_BUCKETS, num_rows, _WORD_BUCKETS
        )
        row_indices = run_ids(buckets[chunk].value_lengths().to_numpy())
        metadata = SparseRows.counting(
            row_indices,
            buckets[chunk].flatten().to_numpy(),
            num_rows,
            _METADATA_BUCKETS,
        )
        ramps = np.clip(
            _text_statistics(texts[chunk], words, hashes)[:, :, None] * _NUM_RAMPS
            - np.arange(_NUM_RAMPS),
            0,
            1,
        )
        doc_features = metadata.beside(
            SparseRows.of_dense(ramps.reshape(num_rows, -1)), _METADATA_BUCKETS
        )
        yield word_counts.scaled(1 / np.maximum(words.lengths, 1)).beside(
            doc_features, _WORD_BUCKETS
        )


def _text_statistics(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    """Compute character, word length and repetition statistics for each text, scaled to between 0 and 1."""
    text_bytes, byte_lengths = unpack(texts.fill_null(""), np.uint8)
    class_masks = (
        np.isin(np.arange(256), list(characters.encode()))
        for characters in _BYTE_CLASSES
    )
    class_ratios = [
        run_sums(mask.take(text_bytes), byte_lengths, np.int32)
        / np.maximum(byte_lengths, 1)
        for mask in class_masks
    ]

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return run_sums(word_values, words.lengths, np.float64) / np.maximum(
            words.lengths, 1
        )

    text_indices = run_ids(words.lengths)
    positions = positions_within_runs(words.lengths)
    lag1_hashes, lag2_hashes = (
        np.where(positions >= lag, np.roll(hashes, lag), 0) for lag in (1, 2)
    )
    text_word_keys = combine_hashes(text_indices, hashes)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    return np.column_stack(
        [
            *np.sqrt(class_ratios),
            np.log1p(words.lengths) / 12,
            mean_per_text(word_lengths) / 16,
            mean_per_text(word_lengths <= 3),
            mean_per_text(hashes == lag1_hashes),
            mean_per_text(_duplicate_mask(text_word_keys)),
            mean_per_text(
                _duplicate_mask(
                    combine_hashes(
                        combine_hashes(text_word_keys, lag1_hashes), lag2_hashes
                    )
                )
            ),
        ]
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for all but one occurrence of each value."""
    order = np.argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[1:]] = np.diff(values[order]) == 0
    return is_duplicate
