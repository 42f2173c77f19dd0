import math
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hoopledger.llm import queries
from hoopledger.llm.mixing import mix_sources, poisson_quantile
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import documents, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def create_documents_by_source(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(n, f"{n:09}", source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def reference_poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_poisson_quantile_inverts_cdf_across_rates(spark):
    rates = (0.0, 1e-9, 0.3, 1.0, 4.5, 90.0, 800.0, 20_000.0)
    probabilities = (1e-9, 0.01, 0.37, 0.5, 0.93, 1 - 1e-7)
    cases = documents(
        spark,
        [(rate, probability) for rate in rates for probability in probabilities],
        "rate double, u double",
    )
    for rate, probability, count in cases.select(
        "*", poisson_quantile(col("rate"), col("u"))
    ).collect():
        assert count == reference_poisson_quantile(rate, probability)


def test_poisson_sampling_matches_target_source_weights(spark):
    docs = create_documents_by_source(spark, web=6000, books=1000, spam=1000)
    rows = mix_sources(docs, {"web": 1, "books": 3, "absent": 5}, epochs=0.5).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx({"web": 1000, "books": 3000}, rel=0.1)
    assert {(row.source, row.target_weight, round(row.rate, 3)) for row in rows} == {
        ("web", 0.25, 0.167),
        ("books", 0.75, 3.0),
    }
    copy_counts = Counter(row.doc_id for row in rows)
    assert statistics.variance(
        copy_counts[n] for n in range(6000, 7000)
    ) == pytest.approx(3, rel=0.15)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (n, copy) for n in copy_counts for copy in range(copy_counts[n])
    }


def test_output_is_globally_shuffled(spark):
    rows = mix_sources(
        create_documents_by_source(spark, a=1000, b=1000), epochs=2
    ).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert (
        abs(statistics.correlation([row.doc_id for row in rows], range(len(rows))))
        < 0.06
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 12


def test_mixture_is_deterministic_per_seed_and_uses_no_python_udfs(spark):
    docs = create_documents_by_source(
        spark, hot=200, **{f"small{n}": 5 for n in range(40)}
    )
    mixed = mix_sources(docs.repartition(7), broadcast_sources=4)
    assert collect_sorted_rows(mixed, "doc_id", "shuffle_key") == collect_sorted_rows(
        mix_sources(docs), "doc_id", "shuffle_key"
    )
    assert collect_sorted_rows(mixed, "doc_id") != collect_sorted_rows(
        mix_sources(docs, seed=1), "doc_id"
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(mixed))


def test_mixes_null_empty_and_duplicate_rows(spark):
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (None, "no id", "a"),
        (3, "twice", "b"),
        (3, "twice", "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_cases, DOCUMENTS_SCHEMA), "rate", "draw", "size", "copies"
    )
    rows = mix_sources(docs, {None: 1, "": 1, "a": 6, "b": 12}, epochs=30).collect()
    assert {(row.doc_id, row.text, row.source) for row in rows} == set(edge_cases)
    assert {(round(row.rate, 9), row.draw, row["size"]) for row in rows} == {
        (30, "mine", "mine")
    }
    assert set(Counter(row.copy for row in rows if row.doc_id == 3).values()) == {2}


def test_empty_inputs_return_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(create_documents_by_source(spark)).collect() == []
    assert mix_sources(create_documents_by_source(spark, a=3), {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(create_documents_by_source(spark, a=3), {"a": -1})


def test_sample_corpus_size_is_approximately_preserved(spark, sample_dir):
    mixed = queries.poisson_mixture(spark, sample_dir)
    weights = collect_sorted_rows(mixed.select("source", "target_weight").distinct())
    assert sum(weight for _, weight in weights) == pytest.approx(1)
    assert mixed.count() == pytest.approx(
        queries.read(spark, sample_dir, "documents").count(), rel=0.15
    )
