"""Tests that validate the models against brute-force NumPy implementations and held-out games."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hoopledger.analytics import sql as analytics_sql
from hoopledger.models import anomalies, forecasts, profiles, queries, ratings
from hoopledger.schemas import COUNT_COLUMNS, GAME_LOGS
from hoopledger.sources.files import read_table, create_report_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    collect_sorted_rows,
    run_sql,
    season,
    create_table_df,
)

STATS = list(profiles.PROFILE_STATS)
COMPLETE_LINES = f"SELECT * FROM game_logs WHERE COLUMNS({STATS}) IS NOT NULL"


def compute_standardized_profiles(data_dir):
    means = run_sql(
        f"SELECT player_id, avg(COLUMNS({STATS})) FROM ({COMPLETE_LINES}) GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1",
        data_dir,
    )
    means = means.df().set_index("player_id")
    return (means - means.mean()) / means.std()


def test_team_strength_solves_colley_equations(spark, filled_dir):
    games_pdf = run_sql(analytics_sql.DECIDED_GAMES, filled_dir).df()
    team_ids = sorted({*games_pdf.winner, *games_pdf.loser})
    won, lost = (
        games_pdf[column].to_numpy()[:, None] == team_ids
        for column in ("winner", "loser")
    )
    incidence = won.astype(int) - lost
    expected_ratings = np.linalg.solve(
        2 * np.eye(len(team_ids)) + incidence.T @ incidence,
        1 + incidence.sum(axis=0) / 2,
    )
    actual = collect_sorted_rows(queries.team_strength(spark, filled_dir))
    assert [row[:3] for row in actual] == list(
        zip(team_ids, won.sum(axis=0), lost.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(
        expected_ratings, abs=1e-6, rel=0
    )


@pytest.fixture(scope="module")
def two_leagues(spark):
    """Return game logs for disjoint leagues of two and five teams, with team 3 playing several games on one day."""
    results = [
        (0, 1, 2),
        (0, 3, 4),
        (0, 3, 4),
        (0, 5, 3),
        (1, 6, 3),
        (1, 4, 7),
        (3, 3, 7),
        (3, 2, 1),
        (3, 5, 6),
    ]
    rows = (
        {
            "game_id": str(n),
            "player_id": team_id,
            "team_id": team_id,
            "game_date": day(day_offset),
            "win_loss": result,
        }
        for n, (day_offset, *team_ids) in enumerate(results)
        for team_id, result in zip(team_ids, "WL")
    )
    return create_table_df(spark, GAME_LOGS, rows)


def test_elo_ratings_are_unchanged_when_groups_exceed_task_row_limit(two_leagues):
    expected = collect_sorted_rows(ratings.compute_elo_ratings(two_leagues))
    assert (3, day(0), 3, 1510.0) in expected
    assert_same_rows(
        collect_sorted_rows(ratings.compute_elo_ratings(two_leagues, max_rows=2)),
        expected,
    )


def test_adjusted_scoring_matches_ridge_regression(spark, filled_dir):
    logs_pdf = run_sql(
        f"{analytics_sql.LINES_WITH_OPPONENT} WHERE points IS NOT NULL", filled_dir
    ).df()
    design = np.hstack(
        [
            pd.get_dummies(logs_pdf[column], dtype=float)
            for column in ("player_id", "opponent_id")
        ]
    )
    mean = logs_pdf.points.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (logs_pdf.points - mean),
    )

    actual = collect_sorted_rows(queries.opponent_adjusted_scoring(spark, filled_dir))
    unadjusted_pdf = logs_pdf.groupby("player_id").points.agg(["count", "mean"])
    assert_same_rows(
        [row[:3] for row in actual], list(unadjusted_pdf.itertuples(name=None))
    )
    assert [row[3] for row in actual] == pytest.approx(
        mean + effects[: len(unadjusted_pdf)], abs=0.004, rel=0
    )


def test_similar_players_are_exact_nearest_neighbors(spark, filled_dir):
    vectors = compute_standardized_profiles(filled_dir)
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - vectors.to_numpy(), axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = [
        (player_id, rank, vectors.index[neighbor_idx], row[neighbor_idx])
        for player_id, row in zip(vectors.index, distances)
        for rank, neighbor_idx in enumerate(row.argsort(kind="stable")[:5], start=1)
    ]
    actual_df = profiles.find_similar_players(
        profiles.build_player_profiles(read_table(spark, filled_dir, GAME_LOGS)),
        cell_size=16,
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_archetypes_have_low_within_cluster_variance(spark, sample_dir):
    vectors = compute_standardized_profiles(sample_dir)
    labels = (
        queries.player_archetypes(spark, sample_dir)
        .toPandas()
        .set_index("player_id")
        .sort_index()
        .archetype
    )
    assert list(labels.index) == list(vectors.index) and set(labels) == set(range(5))
    squared_distances = (
        (vectors.to_numpy()[:, None] - vectors.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[range(len(labels)), labels].sum()
        <= 0.42 * (vectors.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_archetypes_use_one_cluster_per_distinct_profile(spark, kinds):
    vectors = [[0.0, 0.0]] * 200 + [[1000.0**n, 0.0] for n in range(1, kinds)]
    profiles_df = create_report_df(
        spark, enumerate(vectors), "player_id int, vector array<double>"
    ).withColumn("games", lit(10))
    cluster_sizes = Counter(
        row.archetype
        for row in profiles.cluster_player_archetypes(profiles_df).collect()
    )
    assert cluster_sizes == {0: 200, **dict.fromkeys(range(1, kinds), 1)}


def test_form_p_values_approximate_exact_enumeration(spark, filled_dir):
    seasons_sql = f"SELECT player_id, list(points {analytics_sql.GAME_ORDER}) FROM game_logs GROUP BY 1"
    expected = {}
    for player_id, points in run_sql(seasons_sql, filled_dir).fetchall():
        score_counts, recent_points = Counter(p for p in points if p is not None), [
            p for p in points[-5:] if p is not None
        ]
        if score_counts.total() >= 10 and recent_points:
            sum_counts = Counter([0])
            for _ in recent_points:
                sum_counts, prev_sum_counts = Counter(), sum_counts
                for total, n in prev_sum_counts.items():
                    sum_counts.update(
                        {total + score: n * m for score, m in score_counts.items()}
                    )
            p_high = (
                sum(n for total, n in sum_counts.items() if total >= sum(recent_points))
                / sum_counts.total()
            )
            p_low = (
                sum(n for total, n in sum_counts.items() if total <= sum(recent_points))
                / sum_counts.total()
            )
            expected[player_id] = (
                len(recent_points),
                sum(recent_points),
                p_high,
                p_low,
            )
    actual = {row[0]: row[1:] for row in queries.form_luck(spark, filled_dir).collect()}
    assert actual == {
        player_id: pytest.approx(row, abs=0.02, rel=0)
        for player_id, row in expected.items()
    }


def test_form_p_values_for_player_with_more_scores_than_resamples(
    spark, large_scale_plans
):
    points = [*range(-6000, 6001), 0, 0, 0, 0, 0]
    (row,) = anomalies.estimate_form_p_values(
        create_table_df(spark, GAME_LOGS, season(1, points))
    ).collect()
    assert (row.p_high, row.p_low) == pytest.approx((0.5, 0.5), abs=0.01)


def test_unusual_box_scores_match_numpy(spark, filled_dir):
    logs_pdf = run_sql(COMPLETE_LINES, filled_dir).df()
    values = logs_pdf[STATS].to_numpy(float)
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    logs_pdf["distance"] = np.sqrt(
        (scaled @ np.linalg.inv(np.cov(scaled.T)) * scaled).sum(axis=1)
    )
    expected_pdf = logs_pdf.loc[
        logs_pdf.distance > 6, ["game_id", "player_id", "distance"]
    ]
    assert len(expected_pdf)
    assert_same_rows(
        collect_sorted_rows(queries.unusual_box_scores(spark, filled_dir)),
        list(expected_pdf.itertuples(False, None)),
    )


def test_singular_covariance_yields_no_anomalies(spark, tiny_dir):
    logs_df = read_table(spark, tiny_dir, GAME_LOGS)
    assert anomalies.detect_unusual_box_scores(
        logs_df.withColumn("blocks", F.expr("3 * steals - assists + 1"))
    ).isEmpty()


def root_mean_square(errors):
    return float(np.sqrt(np.mean(errors**2)))


@pytest.mark.parametrize(
    "points",
    [
        "points",
        "points + if(player_id % 100 = 7, 150, 0)",
        "5 * points",
        "if(hash(game_id) % 3000 = 0, 400, points)",
    ],
)
def test_predicted_points_outperform_baseline_at_any_offset_and_scale(
    spark, sample_dir, points
):
    logs_df = read_table(spark, sample_dir, GAME_LOGS).withColumn(
        "points", F.expr(points)
    )
    holdout_pdf = forecasts.next_game_points(logs_df).toPandas()
    assert len(holdout_pdf) >= 2000
    model_rmse, baseline_rmse = (
        root_mean_square(holdout_pdf[column] - holdout_pdf.points)
        for column in ("predicted", "baseline")
    )
    assert model_rmse < baseline_rmse


def test_points_are_predicted_for_exactly_the_players_with_enough_history(
    spark, hostile_dir, large_scale_plans
):
    finite_df = queries.next_game_points(spark, hostile_dir).filter(
        "predicted >= 0 AND predicted < double('inf')"
    )
    expected_sql = """
        SELECT player_id, game_id, game_date, points, avg(points) OVER earlier AS baseline
        FROM game_logs WHERE points IS NOT NULL AND game_date IS NOT NULL
        WINDOW earlier AS (PARTITION BY player_id ORDER BY game_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
        QUALIFY count(*) OVER earlier >= 10 AND game_date >= '2025-02-01'"""
    assert_matches_sql(finite_df.drop("predicted"), expected_sql, hostile_dir)


def test_winner_forecasts_have_better_brier_score_than_chance(spark, sample_dir):
    holdout_pdf = queries.game_winner_forecast(spark, sample_dir).toPandas()
    assert len(holdout_pdf) >= 500
    assert np.mean((holdout_pdf.p_a_wins - holdout_pdf.a_won) ** 2) <= 0.235


def test_winners_are_forecast_for_exactly_the_decided_games(
    spark, hostile_dir, large_scale_plans
):
    forecast_df = queries.game_winner_forecast(spark, hostile_dir)
    expected_sql = f"""
        SELECT game_id, game_date, least(winner, loser) AS team_a, greatest(winner, loser) AS team_b,
               winner < loser AS a_won
        FROM ({analytics_sql.DECIDED_GAMES}) WHERE game_date >= '2025-02-01'"""
    assert_matches_sql(
        forecast_df.filter("p_a_wins BETWEEN 0 AND 1").drop("p_a_wins"),
        expected_sql,
        hostile_dir,
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (forecasts.next_game_points, ("game_id", "player_id", "predicted")),
        (forecasts.game_winner_forecast, ("game_id", "p_a_wins")),
    ],
)
def test_forecasts_do_not_leak_same_day_or_future_data(spark, tiny_dir, model, columns):
    logs_df = read_table(spark, tiny_dir, GAME_LOGS)
    perturbations = {column: f"{column} + 7" for column in ("minutes", *COUNT_COLUMNS)}
    perturbations["win_loss"] = "translate(win_loss, 'WL', 'LW')"
    perturbed_df = logs_df.withColumns(
        {
            c: F.expr(f"if(game_date >= '2025-02-15', {expr}, {c})")
            for c, expr in perturbations.items()
        }
    )
    before, after = (
        collect_sorted_rows(model(df).filter("game_date <= '2025-02-15'"), *columns)
        for df in (logs_df, perturbed_df)
    )
    assert before
    assert_same_rows(after, before)


def test_imputed_minutes_have_rmse_well_below_holdout_std(spark, sample_dir):
    holdout_pdf = (
        queries.impute_minutes(spark, sample_dir).toPandas().dropna(subset="minutes")
    )
    assert len(holdout_pdf) >= 2000
    assert (
        root_mean_square(holdout_pdf.estimated_minutes - holdout_pdf.minutes)
        <= 0.72 * holdout_pdf.minutes.std()
    )


def test_minutes_are_imputed_for_every_row_outside_training_set(
    spark, hostile_dir, large_scale_plans
):
    imputed_df = queries.impute_minutes(spark, hostile_dir).filter(
        "estimated_minutes BETWEEN 0 AND 60"
    )
    expected_sql = """
        SELECT game_id, player_id, if(isfinite(minutes), minutes, NULL) AS minutes FROM game_logs
        WHERE points IS NOT NULL AND (game_date < '2025-02-01' AND isfinite(minutes)) IS NOT TRUE"""
    assert_matches_sql(imputed_df.drop("estimated_minutes"), expected_sql, hostile_dir)


def test_imputation_does_not_leak_holdout_minutes(spark, tiny_dir):
    logs_df = read_table(spark, tiny_dir, GAME_LOGS)
    masked_df = logs_df.withColumn(
        "minutes", F.expr("if(game_date < '2025-02-01', minutes, NULL)")
    )
    assert_same_rows(
        *(
            collect_sorted_rows(forecasts.impute_minutes(df).drop("minutes"))
            for df in (logs_df, masked_df)
        )
    )


def test_models_fall_back_to_simple_averages_without_training_rows(spark):
    logs_df = create_table_df(spark, GAME_LOGS, season(1, [10] * 10 + [30]))
    assert collect_sorted_rows(
        forecasts.next_game_points(logs_df, train_before=day(0)), "predicted"
    ) == [(10.0,)]
    assert set(
        collect_sorted_rows(
            forecasts.impute_minutes(logs_df, train_before=day(0)), "estimated_minutes"
        )
    ) == {(0.0,)}
