import math

import numpy as np
import pytest

from hoopledger.llm import queries
from hoopledger.llm.embeddings import LSHConfig, Quantiser, near_duplicate_vectors
from hoopledger.session import settings
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import components, documents, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_deduplicate(vectors, labels):
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    roots = components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def estimate_similarities(config, left, right):
    quantiser = Quantiser(config, left.shape[1])
    codes = [quantiser.encode(side) for side in (left, right)]
    return quantiser.estimate(
        *(
            quantiser.reconstruct(bits, factors[n], n)
            for n, (bits, factors) in enumerate(codes)
        )
    )


def test_estimate_is_unbiased_with_five_sigma_error_bound():
    left, right = np.zeros((2, 1, 64))
    left[0, 0], right[0, :2] = 1, (0.98, math.sqrt(1 - 0.98**2))
    trials = [
        estimate_similarities(LSHConfig(seed=seed), left, right) for seed in range(300)
    ]
    cosines, bounds = np.reshape(trials, (-1, 2)).T
    assert cosines.mean() == pytest.approx(0.98, abs=3 * cosines.std() / math.sqrt(300))
    assert (
        bounds.mean() == pytest.approx(5 * cosines.std(), rel=0.15)
        and (cosines + bounds >= 0.98).all()
    )


def test_quantised_codes_alone_prune_dissimilar_vectors():
    left, right = (
        l2_normalize(side + 1)
        for side in np.random.default_rng(0).normal(size=(2, 200, 64))
    )
    cosines, bounds = estimate_similarities(LSHConfig(), left, right)
    assert (left @ right.T).mean() > 0.45 and (cosines + bounds >= 0.98).mean() < 0.001


@pytest.mark.parametrize("vectors", [10**7, 10**9, 10**11])
def test_bands_scale_with_vectors_per_label_without_increasing_miss_rate(vectors):
    default_config = LSHConfig()
    scaled_config = LSHConfig().sized_for(vectors)
    assert (
        default_config.sized_for(0) == default_config.sized_for(10**6) == default_config
    )
    assert (
        32 <= vectors / 2**scaled_config.band_bits <= 64
        and scaled_config.miss_rate <= default_config.miss_rate
    )

    base, orthogonal = l2_normalize(
        np.random.default_rng(2).normal(size=(1000, 64))
    ).reshape(2, 500, 64)
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    at_threshold = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    quantiser = Quantiser(scaled_config, 64)
    base_bands, near_bands, far_bands = (
        quantiser.band_values(quantiser.encode(side)[0])
        for side in (base, at_threshold, orthogonal)
    )
    assert (base_bands == near_bands).any(axis=1).all() and not (
        base_bands == far_bands
    ).any()


@pytest.mark.parametrize(
    "search",
    [LSHConfig(tile_rows=20), LSHConfig(bands=6, band_bits=1, tile_rows=20)],
    ids=["as_given", "lengthened"],
)
def test_duplicates_match_brute_force_across_tiles_and_batches(
    spark, large_scale_plans, search
):
    rng = np.random.default_rng(1)
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 80, 400)])
    vectors = rng.normal(size=(80, 32))[cluster_ids] + rng.normal(
        size=(600, 32)
    ) * rng.uniform(0, 0.22, (600, 1))
    vectors = np.vstack([vectors * rng.uniform(0.1, 9, (600, 1)), *[vectors[::60]] * 3])
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    df = documents(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = collect_sorted_rows(near_duplicate_vectors(df, search))
    assert actual == brute_force_deduplicate(vectors, labels)


def test_invalid_vectors_are_never_matched(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    invalid_rows = [
        (10 + 2 * n + copy, vector, 0)
        for n, vector in enumerate(invalid_vectors)
        for copy in range(2)
    ]
    singletons = [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 0),
        (33, [-1.0, -1.0], 0),
    ]
    duplicates = [
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 0),
        (2, [1e-300, 1e-300], 0),
        (None, [2.0, 2.1], 0),
    ]
    df = with_conflicting_columns(
        documents(
            spark,
            [*invalid_rows, *singletons, *duplicates, (40, [3.0], 0)],
            EMBEDDINGS_SCHEMA,
        ),
        "digest",
        "kept",
    )
    assert collect_sorted_rows(near_duplicate_vectors(df)) == [
        *[(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False)],
        *[
            (vec_id, 0, vec_id, True)
            for vec_id, _, _ in [*invalid_rows, *singletons, (40, [3.0], 0)]
        ],
        (None, 3, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(documents(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_sample_vectors_match_brute_force(spark, tiny_dir):
    _, vectors, labels = zip(
        *collect_sorted_rows(queries.read(spark, tiny_dir, "embeddings"))
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, tiny_dir)
    ) == brute_force_deduplicate(np.array(vectors), labels)
