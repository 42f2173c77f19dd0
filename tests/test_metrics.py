"""Tests for the metrics and reports against manually calculated results."""

import pytest

from hoopledger.analytics import metrics, reports, sql, teammates
from hoopledger.schemas import GAME_LOGS, PLAYERS, ROLLING_STATS, SEASON_SUMMARY, TEAMS
from hoopledger.sources.files import read_table
from tests.helpers import (
    assert_matches_sql,
    day,
    collect_sorted_rows,
    season,
    create_table_df,
)

# Each case holds the points in game order, the expected summary (games, mean, standard deviation, consistency),
# and the expected form (recent mean, z-score, status), or None if the player is not classified.
SEASONS = {
    "streak": ([10] * 15 + [30] * 5, (20, 15.0, 8.885, 0.592), (30.0, 3.775, "hot")),
    "slump": ([30] * 15 + [10] * 5, (20, 25.0, 8.885, 0.355), (10.0, -3.775, "cold")),
    "no variance": ([20] * 10, (10, 20.0, 0.0, 0.0), (20.0, None, "normal")),
    "zero mean": ([0] * 10, (10, 0.0, 0.0, None), (0.0, None, "normal")),
    "one game": ([12], (1, 12.0, None, None), None),
    "no points": ([None] * 12, (0, None, None, None), None),
    "nine games": (range(1, 10), (9, 5.0, 2.739, 0.548), None),
    "ten games": (range(1, 11), (10, 5.5, 3.028, 0.55), (8.0, 1.846, "normal")),
    "null points": ([10, None, 20] + [None] * 5, (2, 15.0, 7.071, 0.471), None),
    "null recent form": (
        [*range(1, 11)] + [None] * 5,
        (10, 5.5, 3.028, 0.55),
        (None, None, "normal"),
    ),
    "alternating": ([10, 20] * 20, (40, 15.0, 5.064, 0.338), (16.0, 0.442, "normal")),
    "one short of qualifying": (
        [30] * 39,
        (39, 30.0, 0.0, 0.0),
        (30.0, None, "normal"),
    ),
    "tie to even": ([1] + [0] * 15, (16, 0.062, 0.25, 4.0), (0.0, -0.555, "normal")),
    "just above a tie": (
        [3] + [2] * 79,
        (80, 2.013, 0.112, 0.056),
        (2.0, -0.26, "normal"),
    ),
    "just below a tie": (
        [5] * 3 + [4] * 77,
        (80, 4.037, 0.191, 0.047),
        (4.0, -0.433, "normal"),
    ),
}


@pytest.fixture(scope="module")
def logs(spark):
    games = (
        game
        for player_id, (points, _, _) in enumerate(SEASONS.values())
        for game in season(player_id, points)
    )
    return create_table_df(spark, GAME_LOGS, games)


@pytest.fixture(scope="module")
def named_players(spark):
    return create_table_df(
        spark,
        PLAYERS,
        (
            {"player_id": player_id, "full_name": name}
            for player_id, name in enumerate(SEASONS)
        ),
    )


def test_season_summary(logs):
    actual = collect_sorted_rows(
        metrics.season_summary(logs),
        "player_id",
        "games_played",
        "pts_avg",
        "pts_std",
        "pts_consistency",
    )
    assert actual == [
        (player_id, *summary)
        for player_id, (_, summary, _) in enumerate(SEASONS.values())
    ]


def test_outliers_from_game_logs_and_from_derived_tables(logs):
    expected = [
        (player_id, *form)
        for player_id, (_, _, form) in enumerate(SEASONS.values())
        if form
    ]
    from_tables_df = metrics.classify_form(
        metrics.season_summary(logs), metrics.last_games(metrics.rolling_stats(logs), 1)
    )
    for form_df in (metrics.classify_form_from_games(logs), from_tables_df):
        assert (
            collect_sorted_rows(
                form_df, "player_id", "pts_recent5", "pts_zscore", "status"
            )
            == expected
        )


def test_status_uses_unrounded_zscore(spark):
    rows = [
        {
            "player_id": player_id,
            "games_played": 10,
            "pts_avg": 10.0,
            "pts_std": std,
            "pts_roll5": 14.0,
        }
        for player_id, std in enumerate([4.473, 4.472])
    ]
    form_df = metrics.classify_form(
        create_table_df(spark, SEASON_SUMMARY, rows),
        create_table_df(spark, ROLLING_STATS, rows),
    )
    assert collect_sorted_rows(form_df, "player_id", "pts_zscore", "status") == [
        (0, 2.0, "normal"),
        (1, 2.0, "hot"),
    ]


def test_form_thresholds_are_configurable(logs):
    form_df = metrics.classify_form_from_games(
        logs, metrics.FormRule(min_games=9, hot=1.5, cold=-4)
    )
    assert collect_sorted_rows(metrics.status_counts(form_df)) == [(12, 3, 0)]


def test_null_points_count_toward_rolling_window_size(spark):
    rolling_df = metrics.rolling_stats(
        create_table_df(spark, GAME_LOGS, season(1, [10, None, 20] + [None] * 5))
    )
    _, pts_roll5, pts_roll10 = zip(
        *collect_sorted_rows(rolling_df, "game_id", "pts_roll5", "pts_roll10")
    )
    assert pts_roll5 == (10, 10, 15, 15, 15, 20, 20, None)
    assert pts_roll10 == (10, 10, 15, 15, 15, 15, 15, 15)


def test_games_are_ordered_by_date_nulls_last_then_by_string_id(spark):
    games = [("1", None), ("9", day(1)), ("10", day(1)), ("5", day(0))]
    logs_df = create_table_df(
        spark,
        GAME_LOGS,
        (
            {"player_id": 1, "game_id": game_id, "game_date": date}
            for game_id, date in games
        ),
    )
    assert [row.game_id for row in reports.trend_from_games(logs_df, 1).collect()] == [
        "5",
        "10",
        "9",
        "1",
    ]
    assert reports.trend_from_games(logs_df, 2).isEmpty()


def test_most_consistent_thresholds_are_inclusive(logs, named_players):
    leaderboard_df = reports.leaderboard(metrics.season_summary(logs), named_players)
    assert collect_sorted_rows(
        reports.most_consistent(leaderboard_df), "full_name"
    ) == [("alternating",)]


def test_leaders_break_ties_by_lowest_id_without_exceeding_limit(spark):
    rows = [
        {"player_id": n, "games_played": 40, "reb_avg": None if n == 0 else 5.0}
        for n in reversed(range(13))
    ]
    leaderboard_df = reports.leaderboard(
        create_table_df(spark, SEASON_SUMMARY, rows),
        create_table_df(spark, PLAYERS, rows),
    )
    assert [
        row.player_id for row in reports.leaders(leaderboard_df, "reb_avg").collect()
    ] == list(range(1, 11))


def test_player_name_resolves_to_lowest_id_with_games(spark):
    players_df = create_table_df(
        spark, PLAYERS, ({"player_id": n, "full_name": "Ada"} for n in (1, 2, 3))
    )
    logs_df = create_table_df(spark, GAME_LOGS, season(2, [1]) + season(3, [1]))
    assert reports.resolve_player_id(logs_df, players_df, "Ada") == 2
    assert reports.resolve_player_id(logs_df, players_df, "ada") is None


def test_team_comparison_groups_by_name_and_sorts_null_points_first(spark):
    team_names = {1: "Owls", 2: "Owls", 3: "Elks", 4: "Idle"}
    teams_df = create_table_df(
        spark,
        TEAMS,
        (
            {"team_id": team_id, "full_name": name}
            for team_id, name in team_names.items()
        ),
    )
    rows = [(1, 1, 10), (1, 2, 10), (2, 1, 10), (2, 2, 11), (1, 3, None), (1, None, 50)]
    logs_df = create_table_df(
        spark,
        GAME_LOGS,
        (dict(zip(("player_id", "team_id", "points"), row)) for row in rows),
    )
    assert reports.team_comparison(logs_df, teams_df).collect() == [
        ("Elks", 1, None, None),
        ("Owls", 2, 10.3, 41),
    ]


@pytest.mark.parametrize("largest_lineup", [1, 3, 10_000])
def test_skew_handling_for_large_lineups_preserves_all_teammate_pairs(
    spark, hostile_dir, largest_lineup
):
    actual_df = teammates.teammate_with_without(
        read_table(spark, hostile_dir, GAME_LOGS), largest_lineup=largest_lineup
    )
    assert_matches_sql(actual_df, sql.TEAMMATE_WITH_WITHOUT, hostile_dir)
