"""The insults and their obfuscated spellings in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit, unhex

from hoopledger.llm import deobfuscation, queries
from hoopledger.llm.deobfuscation import lattice_edges
from hoopledger.llm.toxicity import ToxicityClassifier
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    create_indexed_documents,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "i d i o t": "idiot",
    "I.D.1.0.T": "idiot",
    "$tup1d": "stupid",
    "stuuuupiiid": "stupid",
    "stu-pid": "stupid",
    "m0r0n": "moron",
    "l 0 s 3 r": "loser",
    "looooser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    """Return a classifier trained only on unobfuscated text."""
    rng = random.Random(0)
    insults = sorted(set(OBFUSCATED_WORDS.values()))
    labels = [int(n % 4 == 0) for n in range(600)]
    texts = [
        f"{generate_random_text(rng, 20)} {rng.choice(insults) if label else 'mp3'} {generate_random_text(rng, 20)}"
        for label in labels
    ]
    return ToxicityClassifier.fit(
        create_indexed_documents(spark, texts),
        documents(spark, enumerate(labels), LABELS_SCHEMA),
    )


def test_deobfuscates_words_and_preserves_normal_spelling(spark, model):
    cases = {
        f"Ba {obfuscated}\nde": f"ba {plain}\nde"
        for obfuscated, plain in OBFUSCATED_WORDS.items()
    }
    cases |= {text: text for text in ("an mp3 from 1999, idiot!", "")} | {None: ""}
    deobfuscated = create_indexed_documents(spark, cases).select(
        "text", model.deobfuscator.restored("text")
    )
    assert dict(collect_sorted_rows(deobfuscated)) == cases


def test_viterbi_finds_minimum_cost_path(model):
    def enumerate_paths(obfuscated, pos=0):
        if pos == len(obfuscated):
            return [("", 0.0)]
        return [
            (prefix + suffix, edge_cost + suffix_cost)
            for width, prefix, edge_cost in lattice_edges(obfuscated, pos)
            for suffix, suffix_cost in enumerate_paths(obfuscated, pos + width)
        ]

    def negative_log_likelihood(word):
        symbols = [0, 0, 0, *map(deobfuscation._encode_symbol, word), 0]
        costs = model.deobfuscator.costs.reshape([40] * 4)
        return sum(costs.item(*symbols[i : i + 4]) for i in range(len(symbols) - 3))

    assert np.exp(-model.deobfuscator.costs).sum(axis=1) == pytest.approx(1, abs=1e-4)
    for obfuscated in [*OBFUSCATED_WORDS, "|\\|0|-|u", "b4d3e1"]:
        expected, _ = min(
            enumerate_paths(obfuscated),
            key=lambda path: path[1]
            + sum(map(negative_log_likelihood, path[0].split(" "))),
        )
        assert model.deobfuscator.decode(obfuscated) == expected


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    context = generate_random_text(random.Random(9), 40)
    scored = model.score(
        create_indexed_documents(
            spark,
            [
                f"{context} {word}"
                for word in ["mp3", *OBFUSCATED_WORDS, *OBFUSCATED_WORDS.values()]
            ],
        )
    )
    non_toxic_score, *scores = (
        score for _, score in collect_sorted_rows(scored, "doc_id", "score")
    )
    assert (
        scores[: len(OBFUSCATED_WORDS)] == scores[len(OBFUSCATED_WORDS) :]
        and min(scores) > 0.5 > non_toxic_score
    )
    assert "Exchange" not in physical_plan(scored)


def test_scores_edge_case_rows_without_truncation(spark, model):
    edge_cases = documents(
        spark,
        [
            (1, None),
            (1, None),
            (2, ""),
            (3, "la " * 600_000 + "1d10t " * 30_000),
            (4, "a1" * 9_000),
        ],
    )
    invalid_utf8 = spark.range(1).select(
        lit(None).cast("long"), unhex(lit("61FF62")).cast("string")
    )
    scored = model.score(
        with_conflicting_columns(edge_cases.union(invalid_utf8), "score")
    )
    null, duplicate, empty, toxic_suffix, *others = (
        score for _, score in collect_sorted_rows(scored, "doc_id", "score")
    )
    assert (
        null == duplicate == empty < 0.5 < toxic_suffix
        and len(others) == 2
        and max(others) < 0.5
    )
    assert model.score(create_indexed_documents(spark, [])).collect() == []


def test_untrained_model_returns_neutral_score(spark):
    untrained = ToxicityClassifier.fit(
        create_indexed_documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        untrained.score(create_indexed_documents(spark, ["1d10t"])), "score"
    ) == [(0.5,)]


def test_sample_corpus_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, sample_dir
):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    labels = dict(
        collect_sorted_rows(
            queries.read(spark, sample_dir, "labels"), "doc_id", "toxic"
        )
    )
    non_toxic_predictions, toxic_predictions = (
        [row.predicted for row in rows if row.held_out and labels.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(non_toxic_predictions) <= 0.02 and np.mean(toxic_predictions) >= 0.8
