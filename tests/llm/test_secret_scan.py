"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from hoopledger.llm import queries
from hoopledger.llm.crf import INSIDE, OUTSIDE, TAGS, LinearChainCRF, TokenSequences
from hoopledger.llm.secret_examples import generate_labeled_examples
from hoopledger.llm.secret_scan import (
    CRF_KIND,
    SecretScanner,
    pattern_secrets,
    redact_secrets,
)
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    create_indexed_documents,
    generate_random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(0)
    return SecretScanner.fit(
        create_indexed_documents(
            spark, [generate_random_text(rng, 60) for _ in range(500)]
        )
    )


def collect_tagged_spans(scanner, docs):
    rows = collect_sorted_rows(scanner.scan(docs), "doc_id", "secrets")
    return [
        [(start, end) for kind, start, end in secrets if kind == CRF_KIND]
        for _, secrets in rows
    ]


def path_scores(model, features):
    """Return the score of every valid tag sequence for one token sequence."""
    transitions_by_path = {
        tags: list(zip((OUTSIDE, *tags), tags))
        for tags in product(TAGS, repeat=len(features))
    }
    return {
        tags: sum(model.transitions[transition] for transition in transitions)
        + model.emissions[0][features, list(tags)].sum()
        for tags, transitions in transitions_by_path.items()
        if (OUTSIDE, INSIDE) not in transitions
    }


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=(3, 3)), [rng.normal(size=(7, 3))])
    features = [rng.integers(7, size=length) for length in (3, 1, 5, 2, 5, 4)]
    sequences = TokenSequences(
        [np.concatenate(features)], np.array([len(sequence) for sequence in features])
    )
    best_paths = [
        max((scores := path_scores(model, sequence)), key=scores.get)
        for sequence in features
    ]
    assert model.decode(sequences).tolist() == [
        tag for tags in best_paths for tag in tags
    ]

    def compute_loss():
        sequence_scores = (path_scores(model, sequence) for sequence in features)
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tags]
            for scores, tags in zip(sequence_scores, best_paths)
        )

    for weights, gradient in zip(
        [model.transitions, *model.emissions],
        model.gradients(sequences, np.concatenate(best_paths)),
    ):
        for index in np.ndindex(weights.shape):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_patterns_enforce_minimum_match_length():
    assignments = (
        "é😀 API_KEY\" = 'abc.de' token:token:abcdefg to\N{KELVIN SIGN}en=abcdef"
    )
    text = f"{assignments} AKIA{'A' * 16} AKIA{'A' * 15} {'f' * 24} {'f' * 23}"
    assert pattern_secrets(text) == [
        ("assign", 15, 21),
        ("access", 56, 76),
        ("hex", 97, 121),
    ]


def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(
    spark, scanner
):
    secrets = {
        "ba 😀 the password is {} de": "Marmot47",
        "Authorization: Bearer {}": "Zx81kQ0pLm3NvT9sRb27YwEc",
        "fi {} go": "ghp_" + "q7Lm2Xv9Kp4T" * 3,
        "hu postgres://admin:{}@db.example/app": "plover#9x",
    }
    hard_negatives = [
        "ba version = 10.2.33",
        "de 123e4567-e89b-12d3-a456-426614174000",
        "ka jo.81@mail7.example.com",
    ]
    texts = [
        template.format(secret) for template, secret in secrets.items()
    ] + hard_negatives
    assert not any(map(pattern_secrets, texts))
    detected = [
        [text[a:b] for a, b in spans]
        for text, spans in zip(
            texts, collect_tagged_spans(scanner, create_indexed_documents(spark, texts))
        )
    ]
    assert detected == [[secret] for secret in secrets.values()] + [[]] * len(
        hard_negatives
    )


def test_unseen_examples_are_tagged_accurately(spark, scanner):
    rng = random.Random(1)
    texts, spans = zip(
        *generate_labeled_examples(
            [generate_random_text(rng, 30) for _ in range(400)], 400, seed=1
        )
    )
    expected, detected = (
        {(n, span) for n, doc_spans in enumerate(spans_by_doc) for span in doc_spans}
        for spans_by_doc in (
            spans,
            collect_tagged_spans(scanner, create_indexed_documents(spark, texts)),
        )
    )
    assert len(expected & detected) >= 0.9 * max(len(expected), len(detected))


def test_scans_and_redacts_edge_case_rows_without_truncation(spark, scanner):
    long_prefix = "ba de\n" * 300_000
    key = "0a1b2c3d" * 5
    edge_cases = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, f'{long_prefix}token = "{key}" fi'),
        (None, key),
    ]
    scanned = scanner.scan(
        with_conflicting_columns(documents(spark, edge_cases), "secrets")
    )
    redacted = collect_sorted_rows(
        scanned.select("doc_id", redact_secrets(col("text"), col("secrets")))
    )
    assert redacted == [
        (doc_id, text and text.replace(key, "[SECRET]")) for doc_id, text in edge_cases
    ]
    assert "Exchange" not in physical_plan(scanned)


def test_scanner_can_be_fit_on_empty_corpus(spark):
    empty_docs = create_indexed_documents(spark, [])
    assert (
        SecretScanner.fit(empty_docs, max_training_rows=50).scan(empty_docs).collect()
        == []
    )


def test_sample_corpus_reports_all_pattern_matches_with_few_extra_spans(
    spark, sample_dir
):
    patterns = {
        "assign": r'(token = "[0-9a-f]+)',
        "access": "(AKIA[A-Z0-9]{16,})",
        "hex": "([0-9a-f]{24,})",
    }
    texts = dict(
        collect_sorted_rows(
            queries.read(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.secret_spans(spark, sample_dir).collect()
    for row in rows:
        matches = [
            (kind, *m.span(1))
            for kind in patterns
            for m in re.finditer(patterns[kind], texts[row.doc_id])
        ]
        expected_spans = [
            "{}:{}:{}".format(*span)
            for span in sorted(matches, key=lambda span: span[1])
        ]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in matches) for kind in patterns
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(CRF_KIND)
        ] == expected_spans
    assert len(rows) == len(texts)
    assert (
        sum(CRF_KIND in row.spans for row in rows)
        == sum(row.n_hex > 0 for row in rows)
        > 0
    )


def test_reported_spans_cover_whole_matches_in_code_points(spark, tmp_path):
    cases = [
        (None, ""),
        ("", ""),
        ("é😀 API_KEY\" = 'abc.de'", "assign:3:21"),
        (
            "password=short token:token:abcdefg to\N{KELVIN SIGN}en=abcdef secret\t=abcdef",
            "",
        ),
        (f"\ufeff\x00\r\nmy_Passwd:{'f' * 24}\n{'f' * 23}", "assign:7:38,hex:14:38"),
        (
            f"AKIA{'A' * 15} apikey=AKIA{'1' * 24}",
            "assign:20:55,access:27:55,hex:31:55",
        ),
        (f"AKIA{'B' * 16}TOKEN=abcdef", "access:0:25,assign:20:32"),
    ]
    documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row, (_, expected_spans) in zip(
        sorted(queries.secret_spans(spark, str(tmp_path)).collect()), cases, strict=True
    ):
        assert row[1:4] == tuple(map(expected_spans.count, ("assign", "access", "hex")))
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith(CRF_KIND)
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
