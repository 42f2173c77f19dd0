"""Sketch estimates must stay within their error bounds when compared with exact results."""

import numpy as np
import pytest

from hoopledger.analytics import queries, sketches
from tests.helpers import run_sql


def test_approx_coverage_is_within_five_percent(spark, filled_dir):
    periods = (
        "unnest([game_date::VARCHAR, strftime(game_date, '%Y-%m'), 'all']) AS period"
    )
    exact = run_sql(
        f"""SELECT period, count(*), count(DISTINCT player_id), count(DISTINCT game_id)
            FROM (SELECT *, {periods} FROM game_logs WHERE game_date IS NOT NULL) GROUP BY period ORDER BY period""",
        filled_dir,
    )
    for actual, expected in zip(
        sorted(queries.approx_coverage(spark, filled_dir).collect()),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, filled_dir
):
    exact = run_sql(
        """SELECT period, stat, list(value) FROM (
               SELECT unnest([strftime(game_date, '%Y-%m'), 'all']) AS period, stat, value
               FROM game_logs UNPIVOT (value FOR stat IN (points, rebounds, assists, minutes))
               WHERE game_date IS NOT NULL AND isfinite(value)
           ) GROUP BY ALL""",
        filled_dir,
    )
    groups = {
        (period, stat): np.array(values) for period, stat, values in exact.fetchall()
    }
    actual = queries.approx_stat_percentiles(spark, filled_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, pct) for key in groups for pct in sketches.PERCENTILES
    )
    for row in actual:
        values = groups[row.period, row.stat]
        tolerance = 0.002 + 1 / len(values)
        assert row.n == len(values) and row.estimate in values
        assert (
            np.mean(values < row.estimate) - tolerance
            <= row.pct / 100
            <= np.mean(values <= row.estimate) + tolerance
        )


def test_finds_heavy_hitter_players_in_raw_game_logs(spark, filled_dir):
    exact = run_sql(
        "SELECT player_id, count(*) FROM raw_game_logs WHERE player_id NOTNULL GROUP BY ALL",
        filled_dir,
    )
    assert_heavy_hitters(
        dict(queries.approx_heavy_players(spark, filled_dir).collect()),
        dict(exact.fetchall()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_PARTITIONS_PER_MERGE", 2)
    key_expr = "CASE WHEN id < 130000 THEN -1 WHEN id < 250000 THEN -2 - int(sqrt(id - 130000)) ELSE id END AS key"
    df = spark.range(400_000).selectExpr(key_expr).repartition(5)
    exact = df.groupBy("key").count()
    assert_heavy_hitters(
        dict(sketches.approx_heavy_keys(df, "key").collect()), dict(exact.collect())
    )


def assert_heavy_hitters(estimates: dict, exact_counts: dict):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count > total / 1000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= total / 2000
            and abs(estimate - exact_counts[key]) <= total / 2000
        )
