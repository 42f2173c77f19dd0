import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from hoopledger.llm import jaccard, queries, sql
from hoopledger.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_clusters,
    similar_pairs,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.helpers import (
    tokenize_on_whitespace,
    components,
    documents,
    create_indexed_documents,
    generate_random_text,
    run_sql,
    with_conflicting_columns,
)


def shingles(text, width=5):
    words = tokenize_on_whitespace(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    pairs = ((a, b) for a, b in combinations(sets, 2) if sets[a] & sets[b])
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_random_text(
            rng, rng.randrange(2), vocabulary=3
        ).split()
    return " ".join(words)


def generate_near_duplicate_texts(seed):
    """Generate near-duplicates, many close to the similarity threshold, plus texts that only share a long passage."""
    rng = random.Random(seed)
    texts = [generate_random_text(rng, rng.randint(20, 90)) for _ in range(8)]
    for _ in range(330):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    passage = generate_random_text(rng, 60)
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(5, 14))}" for _ in range(40)
    ]
    texts += [
        None,
        "",
        " \n",
        " ",
        "one two",
        "One\ttwo ",
        "one two three",
        "É",
        "é",
        "la " * 50,
        "la " * 9,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("hubs", [True, False])
def test_clusters_match_brute_force(spark, large_scale_plans, monkeypatch, hubs):
    monkeypatch.setattr(jaccard, "_TILE_GROUPS", 4)
    if not hubs:
        original_pairs_with_hubs = jaccard._PrefixIndex.pairs_with_hubs
        monkeypatch.setattr(
            jaccard._PrefixIndex,
            "pairs_with_hubs",
            lambda index: original_pairs_with_hubs(index).filter("a % 2 = 0"),
        )
    texts = generate_near_duplicate_texts(hubs)
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = [
        (n, len(shingle_sets[n]), root)
        for n, root in components(
            shingle_sets, brute_force_similar_pairs(shingle_sets)
        ).items()
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_clusters(create_indexed_documents(spark, texts))
        )
        == expected
    )


def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_texts(2)
    shingle_sets = [shingles(text, 3) for text in texts]
    expected_membership = [
        (n, shingle_sets.index(shingle_set) if shingle_set else n)
        for n, shingle_set in enumerate(shingle_sets)
    ]
    expected_pairs = brute_force_similar_pairs(
        {n: shingle_sets[n] for n, first_id in expected_membership if n == first_id},
        Fraction(7, 10),
    )

    pairs, membership = similar_pairs(
        create_indexed_documents(spark, texts), threshold=0.7, shingle_words=3
    )
    assert collect_sorted_rows(membership) == expected_membership
    assert_same_rows(
        collect_sorted_rows(pairs),
        [(*pair, float(similarity)) for pair, similarity in expected_pairs.items()],
    )


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verified = jaccard._PrefixIndex.verified
    monkeypatch.setattr(
        jaccard._PrefixIndex,
        "verified",
        lambda index, pairs: comparison_counts.append(pairs.count())
        or original_verified(index, pairs),
    )
    base_text = generate_random_text(random.Random(3), 150)
    clusters = near_duplicate_clusters(
        create_indexed_documents(
            spark, [f"{base_text} a{n % 40} b{n}" for n in range(2000)]
        )
    )
    assert (
        set(collect_sorted_rows(clusters, "component_id")) == {(0,)}
        and sum(comparison_counts) <= 2 * 2000
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    letters = "a b c d e f g h"
    long_text = generate_random_text(random.Random(4), 200_000)
    retained_rows = [
        (1, letters),
        (3, "twice"),
        (4, None),
        (4, None),
        (5, ""),
        (None, "no id"),
        (7, long_text),
        (7, "same id"),
    ]
    at_threshold = (2, f"{letters} i")
    below_threshold = (9, f"x y {letters}")
    duplicate_rows = [
        at_threshold,
        (3, "twice"),
        (None, "no id"),
        (None, letters),
        (8, f"{long_text} more"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*duplicate_rows, *retained_rows, below_threshold]),
        "identity",
        "stays",
        "size",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated, "doc_id", "text")) == Counter(
        [*retained_rows, below_threshold]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_clusters(create_indexed_documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_sql(spark, sample_dir):
    expected = sorted(run_sql(sql.NEAR_DUPLICATE_CLASSES, sample_dir))
    assert collect_sorted_rows(queries.jaccard_classes(spark, sample_dir)) == expected
