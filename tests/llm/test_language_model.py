import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from hoopledger.llm import queries
from hoopledger.llm.language_model import RESERVE, KatzModel, good_turing_discounts
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    tokenize_on_whitespace,
    documents,
    made_up_word,
    create_indexed_documents,
    with_conflicting_columns,
)

START, END = "<start token>", "<end token>"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for length in range(order):
                    self.after[history[len(history) - length :]][word] += 1
        self.discounts = []
        for length in range(order):
            count_of_counts = Counter(
                c
                for history, words in self.after.items()
                if len(history) == length
                for c in words.values()
            )
            self.discounts.append(
                good_turing_discounts(
                    [count_of_counts[count] for count in range(1, 8)], 5
                )
            )
        self.totals = {history: words.total() for history, words in self.after.items()}
        self.backoff = cache(self.backoff)
        self.unseen_words = round(
            self.backoff(()) * self.totals[()] / self.discounts[0][0]
        )

    def events(self, text):
        tokens = [START] * (self.order - 1) + tokenize_on_whitespace(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def probability(self, history, word):
        if history not in self.after:
            return self.probability(history[1:], word)
        count = self.after[history][word]
        discounts = self.discounts[len(history)]
        if count:
            return (
                count * discounts[count - 1]
                if count <= len(discounts)
                else count - RESERVE
            ) / self.totals[history]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1 / self.unseen_words
        )

    def backoff(self, history):
        leftover_mass = 1 - math.fsum(
            self.probability(history, word) for word in self.after[history]
        )
        lower_order_mass = (
            math.fsum(
                self.probability(history[1:], word) for word in self.after[history]
            )
            if history
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*event)) for event in self.events(text)
        )


def generate_markov_text(rng, num_words):
    """Generate synthetic text in which each word often determines the next."""
    word_ids = [0]
    for _ in range(num_words):
        word_ids.append(
            (word_ids[-1] * 7 + 1) % 300
            if rng.random() < 0.5
            else int(rng.paretovariate(0.4)) % 5000
        )
    return " ".join(map(made_up_word, word_ids[1:]))


def test_discounts_match_katz_formula_and_reserve_singleton_mass():
    count_of_counts = [1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(count_of_counts, 5)
    assert discounts[0] == pytest.approx((0.6 - 0.21) / 0.79) and len(discounts) == 5
    assert sum(
        n * c * (1 - d) for c, (n, d) in enumerate(zip(count_of_counts, discounts), 1)
    ) == pytest.approx(1000)
    assert len(good_turing_discounts([1000, 300, 140, 80, 70, 35], 5)) == 3
    assert good_turing_discounts([3, 0, 0, 0, 0, 0], 5) == [0.5]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model_across_blocks_and_shards(
    spark, large_scale_plans, tmp_path, order
):
    rng = random.Random(order)
    training_texts = [
        generate_markov_text(rng, rng.randrange(60)) for _ in range(150)
    ] + ["the " * 2000, None, "A\tb\x0bÉ c \r\n"]
    texts = (
        training_texts
        + [generate_markov_text(rng, 40) for _ in range(30)]
        + ["the unheard of", "a B É c"]
    )
    KatzModel.fit(
        create_indexed_documents(spark, training_texts),
        str(tmp_path / "model"),
        order=order,
        block_bytes=2000,
        shard_keys=1500,
    )

    scores = KatzModel.load(spark, str(tmp_path / "model")).score(
        create_indexed_documents(spark, texts), block_bytes=3000
    )
    reference = ReferenceKatzModel(training_texts, order)
    assert [
        score for _, score in collect_sorted_rows(scores, "doc_id", "score")
    ] == pytest.approx(list(map(reference.score, texts)))


def test_probabilities_sum_to_one_for_each_history():
    rng = random.Random(0)
    reference = ReferenceKatzModel(
        [generate_markov_text(rng, 30) for _ in range(60)] + ["always followed"] * 20, 3
    )
    for history in [
        (),
        ("always",),
        (START, START),
        ("not", "seen"),
        *rng.sample(sorted(reference.after), 30),
    ]:
        words = [*reference.after[()], *range(reference.unseen_words)]
        assert math.fsum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1, abs=1e-12)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(5)
    model = KatzModel.fit(
        create_indexed_documents(
            spark, [generate_markov_text(rng, 100) for _ in range(200)]
        )
    )
    text = generate_markov_text(rng, 100_000)
    input_rows = [
        (1, text),
        (2, " ".join(sorted(text.split(), key=lambda _: rng.random()))),
        (3, None),
        (3, ""),
        (None, " "),
    ]
    original, shuffled, *empty_rows = collect_sorted_rows(
        model.score(
            with_conflicting_columns(documents(spark, input_rows), "score", "block")
        )
    )

    assert original[1:4] == pytest.approx(shuffled[1:4]) and original[1] == 100_001
    assert shuffled[4] < original[3] < original[4]
    assert [row[:3] for row in empty_rows] == [
        (3, 1, 1),
        (3, 1, 1),
        (None, 1, 1),
    ] and len({row[3:] for row in empty_rows}) == 1
    assert model.score(create_indexed_documents(spark, [])).collect() == []


def test_model_fit_on_empty_corpus_has_empty_vocabulary(spark):
    assert collect_sorted_rows(
        KatzModel.fit(create_indexed_documents(spark, [])).score(
            create_indexed_documents(spark, ["a b"])
        )
    ) == [(0, 3, 0, 0.0, 0.0)]


def test_sample_corpus_scores_match_reference_with_ten_percent_held_out(
    spark, tiny_dir
):
    texts = dict(
        collect_sorted_rows(
            queries.read(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    unigram_counts = reference.after[()]
    total = reference.totals[()]

    rows = queries.katz_scores(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [
            unigram_counts[word] for _, word in reference.events(texts[row.doc_id])
        ]
        baseline_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(unigram_counts) + 1)))
            for count in token_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row[5:] == pytest.approx(
            (baseline_score, reference.score(texts[row.doc_id]))
        )
