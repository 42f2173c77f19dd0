import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, struct

from hoopledger.operators.components import (
    connected_components,
    split_by_component_size,
)
from hoopledger.operators.linear_system import solve, sparse_matrix
from hoopledger.operators.lookup import lookup_join, prefilter_by_keys
from hoopledger.operators.merge import merge_changes
from hoopledger.operators.neighbours import find_nearest_neighbours
from hoopledger.schemas import Table
from hoopledger.session import settings
from hoopledger.sources.files import create_report_df
from hoopledger.sources.store import create_scratch_store
from tests.helpers import assert_same_rows, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed_facts(spark):
    return spark.range(12000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 7 WHEN id >= 8000 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed_facts, large_scale_plans, how):
    dimension = spark.range(9000).selectExpr("id AS key", "-id AS value")
    salted = lookup_join(skewed_facts, dimension, "key", how, spread_by=["id"])
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed_facts.join(dimension, "key", how)
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, skewed_facts, large_scale_plans
):
    dimension = spark.range(9000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": 32}):
        joined = lookup_join(skewed_facts, dimension, "key", "left", spread_by=["id"])
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows < 4000 / 3


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark):
    df = spark.range(100)
    keys = spark.range(10).selectExpr("int(id) AS id")
    for threshold, expected_count in ((80, 10), (79, 100)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert collect_sorted_rows(prefilter_by_keys(df, keys)) == [
                (n,) for n in range(expected_count)
            ]


nullable_ints = st.none() | st.integers(0, 3)


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    stored=st.dictionaries(st.integers(0, 5), st.tuples(nullable_ints, nullable_ints)),
    batch=st.lists(
        st.tuples(st.integers(0, 7), nullable_ints, nullable_ints), max_size=15
    ),
    limit=st.sampled_from([-1, 10_000]),
)
def test_upsert_matches_row_by_row_updates_and_is_idempotent(
    spark, stored, batch, limit
):
    expected = dict(stored)
    for key, points, steals in batch:
        expected[key] = (points, expected.get(key, (None, steals))[1])

    games = Table(
        "games", dict.fromkeys(["game", "points", "steals"], "int"), key=("game",)
    )
    batch_df = create_report_df(
        spark, ((*row, n) for n, row in enumerate(batch)), f"{games.ddl}, seq int"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    ), create_scratch_store(spark).transaction() as tx:
        tx.replace(
            games,
            create_report_df(
                spark, ((key, *row) for key, row in stored.items()), games.ddl
            ),
        )
        changes = merge_changes(
            tx.read(games), batch_df, games.key, ["points"], ["seq"]
        ).filter("changed")
        updates = changes.filter("NOT inserted").select(
            "game", struct("points").alias("correction")
        )
        tx.merge(games, changes.filter("inserted"), updates, len(batch), lit(True))
        assert collect_sorted_rows(tx.read(games)) == sorted(
            (key, *row) for key, row in expected.items()
        )
        assert (
            merge_changes(tx.read(games), batch_df, games.key, ["points"], ["seq"])
            .filter("changed")
            .isEmpty()
        )


def test_connected_components_handles_chains_hubs_and_self_loops_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("hoopledger.operators.components.MIN_EDGES_PER_TASK", 1)
    shuffled_nodes = random.Random(2).sample(range(10_000, 90_000), 1500)
    components = {
        "ordered chain": [(n, n + 1) for n in range(-500, 500)],
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "hub": [(2**63 - 1, n) for n in range(1000, 2500)],
        "loner": [(5000, 5000)] * 2,
    }
    edges = create_report_df(
        spark,
        (edge for component in components.values() for edge in component),
        "x bigint, y bigint",
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(connected_components(edges))
    node_sets = [
        {node for edge in component for node in edge}
        for component in components.values()
    ]
    assert actual == sorted(
        (node, min(nodes), len(nodes)) for nodes in node_sets for node in nodes
    )


def test_small_components_must_be_within_node_and_edge_limits(spark):
    within_limits = [(1, 2), (2, 3)]
    many_nodes = [(11, 12), (12, 13), (13, 14)]
    many_edges = [(21, 22)] * 5
    edges = create_report_df(
        spark, within_limits + many_nodes + many_edges, "x bigint, y bigint"
    )
    small, large = split_by_component_size(edges, "x", "y", max_nodes=3, max_edges=4)
    assert collect_sorted_rows(small, "x", "y") == within_limits
    assert collect_sorted_rows(large) == many_nodes + many_edges


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_solver_matches_numpy_and_raises_if_not_converged(spark, limit):
    rng = np.random.default_rng(3)
    weights = np.triu(rng.normal(size=(12, 12)) * (rng.random((12, 12)) < 0.3), 1)
    weights += weights.T
    diagonal = 1 + 2 * abs(weights).sum(axis=1)
    rhs = rng.normal(size=12)
    equations = create_report_df(
        spark, zip(range(12), diagonal, rhs), "node bigint, diagonal double, rhs double"
    )
    entries = ((i, j, weights[i, j]) for i, j in zip(*weights.nonzero()))
    matrix = create_report_df(spark, entries, "row bigint, col bigint, weight double")

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    ), sparse_matrix(matrix, equations) as off_diagonal:
        solution = [
            value
            for _, value in collect_sorted_rows(
                solve(equations, off_diagonal, max_residual=1e-6)
            )
        ]
        with pytest.raises(ArithmeticError):
            solve(equations, off_diagonal, max_residual=1e-6, max_steps=2)
    assert solution == pytest.approx(
        np.linalg.solve(np.diag(diagonal) + weights, rhs), abs=1e-6
    )


@pytest.mark.parametrize(
    ("count", "cell_size"), [(1, 64), (4, 64), (600, 20), (300, 3)]
)
def test_nearest_neighbours_match_brute_force_with_ties_and_duplicates(
    spark, count, cell_size
):
    rng = np.random.default_rng(count)
    vectors = rng.integers(-8, 9, (count, 3)) / 4
    vectors[rng.random(count) < 1 / 3] = 0.5
    points = create_report_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )

    expected = []
    for i, distances in enumerate(
        np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2))
    ):
        neighbours = [int(j) for j in distances.argsort(kind="stable") if j != i][:5]
        expected += [
            (i, rank, j, distances[j]) for rank, j in enumerate(neighbours, start=1)
        ]
    assert_same_rows(
        collect_sorted_rows(find_nearest_neighbours(points, 3, 5, cell_size)), expected
    )
