"""An n-gram language model with Katz backoff (Katz, 1987), with distributed training and scoring.

    P(word | history) = discount(c) * c / count(history)                  if c = count(history, word) > 0
                        backoff(history) * P(word | shorter history)      otherwise

The model uses Good-Turing discounting. A backoff weight redistributes exactly the discounted probability mass to the
words never seen after its history, so every conditional distribution sums to one. The recursion ends with
out-of-vocabulary words. Their number is chosen to make each as likely as a word seen once, so that gibberish scores
poorly. No n-gram is pruned. N-grams are identified by 64-bit hashes.

A model is stored as a folder with two Parquet tables, both partitioned by order: ``counts``, sharded by key, and
``backoffs``. Only a few totals and the discounts are stored separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, log10

from hoopledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    run_ids,
    run_sums,
    mix64,
)
from hoopledger.llm.counting import (
    BLOCK_BYTES,
    COUNT_PAGES_SCHEMA,
    KEYS_PER_SHARD,
    SPECTRUM_LENGTH,
    WIDE_ROW_PARQUET_OPTIONS,
    Block,
    Corpus,
)
from hoopledger.operators.lookup import lookup_join
from hoopledger.session import settings
from hoopledger.sources.files import Folder
from hoopledger.sources.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    IntermediateTables,
    materialize,
    create_scratch_folder,
)

BASELINE_PSEUDOCOUNT = 0.1
# Absolute discount for counts above the Good-Turing cutoff. Without it, a history that was only ever followed by
# frequent words would leave no probability mass for any other word.
RESERVE = 0.01

# Hashes of the start-of-text and end-of-text tokens.
_START, _END = mix64(np.arange(2))
_BACKOFF_SCHEMA = "history long, log_backoff double"
_EVALUATION_SCHEMA = """
    doc_id long, number long, n_tokens long, n_known long, base_score double, log_matched double,
    backed_off array<struct<order int, history long>>
"""
_SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class TrainingSummary:
    """Training corpus totals and, for each order, the discount factors for counts 1, 2, and so on."""

    shards: int
    documents: int
    tokens: int
    vocabulary: int
    unseen_words: int
    unseen_share: float
    discounts: list[list[float]]

    @property
    def orders(self) -> range:
        return range(1, len(self.discounts) + 1)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff language model.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
    """

    spark: SparkSession
    folder: str
    summary: TrainingSummary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        order: int = 2,
        max_discounted: int = 5,
        block_bytes: int = BLOCK_BYTES,
        shard_keys: int = KEYS_PER_SHARD,
    ) -> KatzModel:
        """Train on the ``text`` column and save the model to a new ``folder`` (a scratch folder by default).

        Null text is treated as empty, and duplicate rows are counted each time. A model trained on empty input cannot
        distinguish words and scores every text 0. ``block_bytes`` and ``shard_keys`` affect task size, not results.
        """
        if order < 1 or not 1 < max_discounted < SPECTRUM_LENGTH:
            raise ValueError(
                f"The order must be positive, and 2 to {SPECTRUM_LENGTH - 1} counts be discounted."
            )
        spark = docs.sparkSession
        folder = folder or create_scratch_folder(spark, "language-model")
        with IntermediateTables(spark, WIDE_ROW_PARQUET_OPTIONS) as tables, settings(
            spark, SHUFFLE_CLEANUP_SETTINGS
        ):
            corpus = Corpus.tokenise(tables, docs, lit(True), block_bytes)
            num_shards = corpus.shards(shard_keys)
            for n in range(1, order + 1):
                for part_idx, part in enumerate(
                    corpus.count(partial(_ngram_hashes, n), num_shards)
                ):
                    writer = part.write.options(**WIDE_ROW_PARQUET_OPTIONS).mode(
                        "append" if part_idx else "error"
                    )
                    writer.parquet(f"{folder}/counts/order={n}")
            summary = _summarise(
                _read_model_table(spark, folder, "counts"),
                corpus,
                num_shards,
                order,
                max_discounted,
            )
            model = cls(spark, folder, summary)
            model._backoffs_of(corpus).write.partitionBy("order").parquet(
                f"{folder}/backoffs"
            )
        Folder(spark, folder).add_json(_SUMMARY_FILE, asdict(model.summary))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        return cls(
            spark,
            folder,
            TrainingSummary(**Folder(spark, folder).read_json(_SUMMARY_FILE)),
        )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score each input row, including rows with duplicate or null ids. Only ``doc_id`` and ``text`` are used.

        ``score`` is the log10 probability of the whole text, with null treated as empty. ``n_tokens`` includes the
        end token, and ``n_known`` counts the tokens seen in training. ``base_score`` is a baseline: the log10
        probability under a unigram model with add-0.1 smoothing.
        """
        with IntermediateTables(self.spark, WIDE_ROW_PARQUET_OPTIONS) as tables:
            with IntermediateTables(
                self.spark, WIDE_ROW_PARQUET_OPTIONS
            ) as corpus_tables:
                corpus = Corpus.tokenise(
                    corpus_tables, docs, col("doc_id").cast("long"), block_bytes
                )
                evaluated = corpus.map_with_counts(
                    self._replies(corpus),
                    partial(_evaluate, self.summary),
                    _EVALUATION_SCHEMA,
                )
                partial_scores = tables.write(evaluated)
            backoff_keys = partial_scores.select("number", inline("backed_off"))
            weights = _read_model_table(self.spark, self.folder, "backoffs")
            weighted = lookup_join(
                backoff_keys,
                weights,
                ["order", "history"],
                "inner",
                spread_by=["number"],
            )
            backoff_totals = weighted.groupBy("number").agg(
                F.sum("log_backoff").alias("log_backoff")
            )
            score = col("log_matched") + coalesce("log_backoff", lit(0.0))
            scored = partial_scores.drop("backed_off").join(
                backoff_totals, "number", "left"
            )
            return materialize(
                scored.select(
                    "doc_id", "n_tokens", "n_known", "base_score", score.alias("score")
                )
            )

    def _replies(self, corpus: Corpus) -> list[DataFrame]:
        counts = _read_model_table(self.spark, self.folder, "counts")
        return [
            corpus.look_up(
                partial(_ngram_hashes, n),
                counts.filter(col("order") == n),
                self.summary.shards,
            )
            for n in self.summary.orders
        ]

    def _backoffs_of(self, corpus: Corpus) -> DataFrame:
        """Compute the log10 backoff weight of each history.

        The weight is the mass removed by discounting, divided by the lower-order probability of the words never seen
        after that history.
        """
        schema = "order int, history long, freed double, covered double"
        partial_sums = corpus.map_with_counts(
            self._replies(corpus), partial(_partial_history_sums, self.summary), schema
        )
        log_backoff = log10(F.sum("freed") / (1 - F.sum("covered")))
        return partial_sums.groupBy("order", "history").agg(
            log_backoff.alias("log_backoff")
        )


def good_turing_discounts(spectrum: Sequence[int], max_discounted: int) -> list[float]:
    """Compute Katz discount factors for counts 1, 2, and so on from the frequency spectrum (counts of counts).

    The total discounted mass equals the mass of the n-grams seen once. If duplicated text or a small sample makes the
    spectrum so irregular that a discount falls outside (0, 1), the cutoff is lowered. If no cutoff is valid, n-grams
    seen once get a discount factor of 0.5.
    """
    for cutoff in range(max_discounted, 1, -1):
        if (
            all(spectrum[:cutoff])
            and (correction := (cutoff + 1) * spectrum[cutoff] / spectrum[0]) < 1
        ):
            turing_ratios = [
                (count + 1) * spectrum[count] / (count * spectrum[count - 1])
                for count in range(1, cutoff + 1)
            ]
            discounts = [
                (ratio - correction) / (1 - correction) for ratio in turing_ratios
            ]
            if all(0 < discount < 1 for discount in discounts):
                return discounts
    return [0.5]


def _read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = {"counts": COUNT_PAGES_SCHEMA, "backoffs": _BACKOFF_SCHEMA}[name]
    return spark.read.schema(f"{schema}, order int").parquet(f"{folder}/{name}")


def _summarise(
    counts: DataFrame, corpus: Corpus, num_shards: int, order: int, max_discounted: int
) -> TrainingSummary:
    spectrum_sum = array(*(F.sum(col("spectrum")[i]) for i in range(SPECTRUM_LENGTH)))
    stats_by_order = {
        n: stats
        for n, *stats in counts.groupBy("order")
        .agg(F.sum("entries"), spectrum_sum)
        .collect()
    }
    entries, spectra = zip(
        *(
            stats_by_order.get(n, (0, [0] * SPECTRUM_LENGTH))
            for n in range(1, order + 1)
        )
    )
    discounts = [
        good_turing_discounts(spectrum, max_discounted) for spectrum in spectra
    ]

    num_tokens = corpus.words + corpus.documents
    low_counts = np.arange(1, SPECTRUM_LENGTH + 1)
    total_discount = _discount_amounts(low_counts, discounts[0]) @ spectra[
        0
    ] + RESERVE * (entries[0] - sum(spectra[0]))
    unseen_words = max(1, round(total_discount / discounts[0][0]))
    unseen_share = float(total_discount / num_tokens) if num_tokens else 1.0
    return TrainingSummary(
        num_shards,
        corpus.documents,
        num_tokens,
        entries[0],
        unseen_words,
        unseen_share,
        discounts,
    )


def _discount_amounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    """Return the amount that discounting subtracts from each count."""
    amounts = np.array(
        [
            0,
            *((1 - discount) * count for count, discount in enumerate(discounts, 1)),
            RESERVE,
        ]
    )
    return amounts[np.minimum(counts, len(amounts) - 1)]


def _ngram_hashes(order: int, block: Block) -> np.ndarray:
    """Hash the n-gram ending at each token, left-padding each text with start tokens."""
    ngrams = tokens = np.insert(
        block.words, lengths_to_offsets(block.lengths)[1:], _END
    )
    for _ in range(order - 1):
        ngrams = combine_hashes(_lag_tokens(ngrams, block, _START), tokens)
    return ngrams


def _lag_tokens(values: np.ndarray, block: Block, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(block.lengths + 1)[:-1]] = fill_value
    return shifted


@dataclass(frozen=True)
class _NgramStats:
    """Per-token n-gram counts, history counts and discounted conditional probabilities for one order."""

    order: int
    counts: np.ndarray
    history_counts: np.ndarray
    probabilities: np.ndarray


def _ngram_stats_by_order(
    summary: TrainingSummary, block: Block, count_lookups: list[np.ndarray]
) -> Iterator[_NgramStats]:
    """A history is always followed by a token, so its count is that of the shorter n-gram one token earlier."""
    history_counts = np.full(len(block.words) + len(block.lengths), summary.tokens)
    for order, discounts, count_lookup in zip(
        summary.orders, summary.discounts, count_lookups
    ):
        counts = count_lookup[
            np.unique(_ngram_hashes(order, block), return_inverse=True)[1]
        ]
        discounted_counts = counts - _discount_amounts(counts, discounts)
        yield _NgramStats(
            order,
            counts,
            history_counts,
            discounted_counts / np.maximum(history_counts, 1),
        )
        history_counts = _lag_tokens(counts, block, summary.documents)


def _history_hashes(order: int, block: Block) -> np.ndarray:
    return _lag_tokens(_ngram_hashes(order - 1, block), block, _START).view(np.int64)


def _partial_history_sums(
    summary: TrainingSummary, block: Block, count_lookups: list[np.ndarray]
) -> pa.Table:
    """Compute this block's partial sums of discounted mass and lower-order probability for each history.

    The sums are over distinct n-grams, so each occurrence of an n-gram with corpus count c is weighted by 1 / c.
    """
    parts = [
        pa.schema(
            {"order": pa.int32(), "history": pa.int64(), "freed": "f8", "covered": "f8"}
        ).empty_table()
    ]
    for lower_order_stats, stats in pairwise(
        _ngram_stats_by_order(summary, block, count_lookups)
    ):
        histories, history_indices = np.unique(
            _history_hashes(stats.order, block), return_inverse=True
        )
        discounted_mass = (
            _discount_amounts(stats.counts, summary.discounts[stats.order - 1])
            / stats.history_counts
        )
        sums = [
            np.bincount(history_indices, terms / stats.counts)
            for terms in (discounted_mass, lower_order_stats.probabilities)
        ]
        parts.append(
            pa.table(
                [np.full(len(histories), stats.order, np.int32), histories, *sums],
                parts[0].schema,
            )
        )
    return pa.concat_tables(parts)


def _evaluate(
    summary: TrainingSummary, block: Block, count_lookups: list[np.ndarray]
) -> pa.Table:
    """Evaluate the backoff recursion bottom-up for all tokens at once, starting from the out-of-vocabulary case.

    Each token gets the probability of its longest observed n-gram. Every longer observed history requires a backoff
    weight; their keys are returned in ``backed_off`` for a later join with the ``backoffs`` table.
    """
    token_counts = block.lengths + 1
    matched_probs = np.full(
        token_counts.sum(), summary.unseen_share / summary.unseen_words
    )
    needs_backoff = np.zeros((len(matched_probs), len(count_lookups)), bool)
    histories = np.zeros(needs_backoff.shape, np.int64)
    for stats in _ngram_stats_by_order(summary, block, count_lookups):
        matched_probs = np.where(stats.counts > 0, stats.probabilities, matched_probs)
        if stats.order == 1:
            unigram_counts = stats.counts
        else:
            needs_backoff[:, stats.order - 1] = (stats.counts == 0) & (
                stats.history_counts > 0
            )
            histories[:, stats.order - 1] = _history_hashes(stats.order, block)

    token_indices, order_indices = np.nonzero(needs_backoff)
    backoff_keys = pa.StructArray.from_arrays(
        [(order_indices + 1).astype(np.int32), histories[needs_backoff]],
        ["order", "history"],
    )
    baseline_probs = (unigram_counts + BASELINE_PSEUDOCOUNT) / (
        summary.tokens + BASELINE_PSEUDOCOUNT * (summary.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.carries,
            "number": block.row_numbers(),
            "n_tokens": token_counts,
            "n_known": run_sums(unigram_counts > 0, token_counts, np.int64),
            "base_score": run_sums(np.log10(baseline_probs), token_counts),
            "log_matched": run_sums(np.log10(matched_probs), token_counts),
            "backed_off": to_list_array(
                backoff_keys,
                np.bincount(
                    run_ids(token_counts)[token_indices], minlength=len(token_counts)
                ),
            ),
        }
    )
