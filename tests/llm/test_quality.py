import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length

from hoopledger.llm import queries
from hoopledger.llm.learning import SparseRows, labelled_sample
from hoopledger.llm.quality import FactorisationMachine, QualityClassifier
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    create_indexed_documents,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.6)
    x[3] = 0
    model = FactorisationMachine(
        np.array(0.3), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    interactions = sum(
        model.factors[:, i] @ model.factors[:, j] * x[:, i] * x[:, j]
        for i, j in combinations(range(9), 2)
    )
    assert model.margins(SparseRows.of_dense(x)) == pytest.approx(
        0.3 + x @ model.weights + interactions
    )


def test_learns_interaction_between_structure_and_metadata(spark):
    """Uppercase is labelled good for headlines and bad for essays, which requires a feature interaction to model."""
    rng = random.Random(1)
    cases = [
        (rng.random() < 0.5, rng.choice(["headline", "essay"])) for _ in range(400)
    ]
    rows = [
        (n, (str.upper if is_upper else str.lower)(generate_random_text(rng, 30)), kind)
        for n, (is_upper, kind) in enumerate(cases)
    ]
    labels = [int(is_upper == (kind == "headline")) for is_upper, kind in cases]
    docs = documents(spark, rows, "doc_id long, text string, kind string")

    model = QualityClassifier.fit(
        docs,
        documents(spark, enumerate(labels[:300]), LABELS_SCHEMA),
        metadata=["kind"],
    )
    assert collect_sorted_rows(model.keep_good(docs), "doc_id") == [
        (n,) for n, label in enumerate(labels) if label
    ]
    assert "Exchange" not in physical_plan(model.score(docs))


def test_training_sample_is_bounded_and_ignores_null_or_unmatched_labels(spark):
    labels = documents(
        spark,
        [(0, 0), (0, 1), (1, None), (None, 1), (99, 1), (2, 1), (3, 0)],
        LABELS_SCHEMA,
    )
    docs = create_indexed_documents(spark, "abcde")
    assert collect_sorted_rows(
        labelled_sample(docs, labels, "quality", 9), "doc_id", "target"
    ) == [(0, 0.5), (2, 1), (3, 0)]
    assert labelled_sample(docs, labels, "quality", 2).count() == 2


def test_scores_edge_case_rows_without_truncation(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, table) for table in ("documents", "labels")
    )
    model = QualityClassifier.fit(docs, labels)
    good_text = "\n".join(
        text
        for (text,) in collect_sorted_rows(
            docs.join(labels, "doc_id").filter("quality = 1"), "text"
        )[:5]
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (4, good_text + " SPAM!!" * 400_000),
        (None, " \n"),
    ]
    scored = model.score(
        with_conflicting_columns(documents(spark, edge_cases), "score", "buckets")
    )
    null, empty, original, duplicate, spam, blank = (
        score for _, score in collect_sorted_rows(scored, "doc_id", "score")
    )
    assert (
        null == empty
        and original == duplicate > 0.7 > spam
        and 0 <= empty <= 1
        and 0 <= blank <= 1
    )
    assert (
        scored.columns.count("score") == 1
        and model.score(docs.limit(0)).collect() == []
    )


def test_model_without_labels_returns_neutral_scores_and_keeps_all_rows(spark):
    docs = create_indexed_documents(spark, ["some text", None]).withColumn(
        "n_chars", length("text")
    )
    model = QualityClassifier.fit(
        docs, documents(spark, [], LABELS_SCHEMA), ["n_chars"]
    )
    assert (
        collect_sorted_rows(model.score(docs), "score") == [(0.5,), (0.5,)]
        and model.keep_good(docs).count() == 2
    )


def test_sample_corpus_held_out_accuracy_meets_threshold(spark, sample_dir):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    labels = dict(
        collect_sorted_rows(
            queries.read(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
