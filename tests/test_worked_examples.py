"""Query tests on small seasons with hand-calculated expected results, covering nulls, ties and thresholds."""

import datetime
import json

import pytest

from hoopledger.analytics import queries as analytics
from hoopledger.ingest import audits
from hoopledger.ingest import queries as ingest
from hoopledger.schemas import GAME_LOGS
from tests.helpers import (
    assert_same_rows,
    day,
    make_raw_game_log,
    collect_sorted_rows,
    season,
    create_table_df,
)
from tests.hostile_season import write_tables

# After twenty 10-point games, one 20-point game gives a z-score of 1.562, a second 2.349 and a third 3.049.
CONSTANT_POINTS = [10] * 20
TEAMS = [
    {"team_id": n, "abbreviation": code, "full_name": f"Team {n}"}
    for n, code in enumerate("ABBC", 1)
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            collect_sorted_rows(query(spark, write_tables(tmp_path, tables))), expected
        )

    return assert_query_result


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def lines(columns, *rows):
    """Build game log rows, defaulting to player 1 and one game per day unless the given columns override them."""
    return [
        defaults | overrides
        for defaults, overrides in zip(
            season(1, [None] * len(rows)), rows_to_dicts(columns, *rows)
        )
    ]


def players(*player_ids):
    return [
        {"player_id": player_id, "full_name": f"P{player_id}"}
        for player_id in player_ids
    ]


def test_key_violations(check):
    check(
        ingest.key_violations,
        [
            ("raw_teams", 1, None, "duplicate", 2),
            ("raw_players", None, None, "null_key", 2),
            ("raw_game_logs", 1, "01", "duplicate", 2),
            ("game_logs", 1, "2024-10-22", "duplicate", 2),
            ("game_logs", 1, None, "null_key", 1),
        ],
        raw_teams=rows_to_dicts("id", [1], [1], [2]),
        raw_players=rows_to_dicts("id", [None], [None], [1]),
        raw_game_logs=[
            make_raw_game_log(1),
            make_raw_game_log(2),
            make_raw_game_log(3, game_id="1"),
        ],
        game_logs=lines("game_date", [day(0)], [day(0)], [day(1)], [None]),
    )


def test_length_violations(check):
    check(
        ingest.length_violations,
        [("raw_teams", None, "abbreviation", 6, 5)] * 2
        + [("raw_game_logs", 7, "wl", 2, 1)],
        raw_teams=rows_to_dicts(
            "abbreviation", ["🏀" * 5], ["ABCDE "], ["ABCDE "], [None]
        ),
        raw_game_logs=[make_raw_game_log(7, wl="W ", matchup="x" * 20)],
    )


def test_orphan_rows(check):
    check(
        ingest.orphan_rows,
        [
            ("game_logs", "player_id", 2, 2),
            ("game_logs", "team_id", 9, 1),
            ("raw_game_logs", "team_id", 9, 1),
        ],
        raw_players=rows_to_dicts("id", [1], [1], [None]),
        game_logs=lines("player_id team_id", (1, None), (2, 9), (2, None)),
        raw_game_logs=[make_raw_game_log(1, player_id=None, team_id=9)],
    )


def test_active_players(check):
    raw_players = rows_to_dicts(
        "id is_active",
        (1, True),
        (1, True),
        (2, False),
        (3, None),
        (4, True),
        (4, False),
        (None, True),
    )
    check(ingest.active_players, [(1,)], raw_players=raw_players)


def test_correction_audit(check):
    check(
        ingest.correction_audit,
        [
            ("01", 1, "rebounds", 4.0, None, 2, True),
            ("01", 1, "steals", None, 3.0, 2, False),
        ],
        players=players(1),
        game_logs=lines("game_id points rebounds minutes", ("01", 10, 4, float("nan"))),
        raw_game_logs=[
            make_raw_game_log(1, pts=99),
            make_raw_game_log(2, pts=10, stl=3),
            make_raw_game_log(3, pts=7, game_date="TBD"),
        ],
    )


def test_player_list_changes(check):
    check(
        ingest.player_list_changes,
        [
            (2, "changed", "Bo", "Bo ", True, True),
            (3, "removed", "Cy", None, True, None),
            (4, "added", None, "Di", None, None),
        ],
        players=rows_to_dicts(
            "player_id full_name is_active",
            (1, None, None),
            (2, "Bo", True),
            (3, "Cy", True),
        ),
        raw_players=rows_to_dicts(
            "id full_name is_active",
            [1],
            (2, "Bo ", True),
            (3, "Cy", True),
            (3, "Cy"),
            (4, "Di"),
        ),
    )


def test_rebuild_loss_audit(check):
    def make_api_response(player_id, row_set):
        body = json.dumps({"resultSets": [{"headers": [], "rowSet": row_set}]})
        return {
            "request_id": player_id,
            "player_id": player_id,
            "season": "2024-25",
            "http_status": 200,
            "body": body,
        }

    check(
        ingest.rebuild_loss_audit,
        [
            (1, "unlisted", 2, day(3)),
            (2, "inactive", 1, None),
            (3, "failed", 1, None),
            (4, "empty", 1, None),
        ],
        game_logs=lines(
            "player_id game_date", (1, day(3)), *((n, None) for n in range(1, 6))
        ),
        raw_players=rows_to_dicts(
            "id is_active", (2, None), (3, True), (4, True), (5, True)
        ),
        api_responses=[make_api_response(4, []), make_api_response(5, [[]])],
    )


def test_team_code_audit(check):
    check(
        ingest.team_code_audit,
        [
            ("a", "unknown", 1),
            (None, "unknown", 1),
            ("B", "shared", 1),
            ("A", "contradicted", 1),
        ],
        teams=TEAMS,
        game_logs=lines(
            "matchup team_id",
            ["A @ B"],
            ["a @ B"],
            [None],
            ["B @ A"],
            ("B @ A", 3),
            ("A @ B", 4),
        ),
    )


def test_box_score_checks(check):
    columns = "points field_goals_made field_goals_att three_pointers_made free_throws_made minutes plus_minus"
    check(
        ingest.box_score_checks,
        [
            ("0001", 1, "points_mismatch"),
            ("0002", 1, "made_over_attempted"),
            ("0002", 1, "threes_over_field_goals"),
            ("0003", 1, "negative"),
        ],
        game_logs=lines(
            columns,
            (7, 2, 2, 2, 1, float("nan"), -9),
            (8, 2, 2, 2, 1),
            (None, 3, 2, 4, 0),
            [-1],
        ),
    )


def test_reconciliation(spark):
    columns = "game_id player_id points steals minutes"
    stored_rows = rows_to_dicts(
        columns,
        ("a", 1, 5, 1, float("nan")),
        ("b", 1, 5),
        ("c", 1, 5, 1),
        ("01", 1),
        ("a", 2),
    )
    source_rows = rows_to_dicts(
        columns, ("a", 1, 5, 1), ("b", 1), ("c", 1, 6, 2), ("1", 1)
    )
    assert collect_sorted_rows(
        audits.reconciliation(
            *(
                create_table_df(spark, GAME_LOGS, rows)
                for rows in (stored_rows, source_rows)
            )
        )
    ) == [
        ("01", 1, "surplus", None, False),
        ("1", 1, "missing", None, True),
        ("b", 1, "differs", "points", True),
        ("c", 1, "differs", "points,steals", False),
    ]


def test_stat_ranks(check):
    check(
        analytics.stat_ranks,
        [
            (1, "points", 9.0, 1, 1.0),
            (2, "points", 9.0, 1, 1.0),
            (3, "points", 5.0, 3, 1 / 3),
        ],
        game_logs=season(1, [9] * 40)
        + season(2, [8, 10] * 20)
        + season(3, [5] * 40)
        + season(4, [30] * 39 + [None]),
    )


def test_leaderboard_history(check):
    check(
        analytics.leaderboard_history,
        [
            (day(39), 1, 1, "P1", 40, 9.0),
            (day(39), 2, 2, "P2", 40, 9.0),
            (day(40), 1, 2, "P2", 41, 10.0),
            (day(40), 2, 1, "P1", 40, 9.0),
        ],
        players=players(1, 2),
        game_logs=season(1, [9] * 40)
        + season(2, [9] * 40 + [50])
        + season(3, [30] * 40),
    )


def test_form_history(check):
    baseline_rows = [
        (1, f"{n:04d}", day(n), n + 1, 10.0, 10.0, None, "normal") for n in range(9, 20)
    ]
    rising_rows = [
        (1, "0020", day(20), 21, 10.476, 12.0, 1.562, "normal"),
        (1, "0021", day(21), 22, 10.909, 14.0, 2.349, "hot"),
    ]
    check(
        analytics.form_history,
        baseline_rows + rising_rows,
        game_logs=season(1, CONSTANT_POINTS + [20, 20]) + season(2, [5] * 9 + [None]),
    )


def test_form_streaks(check):
    check(
        analytics.form_spells,
        [
            (1, "0021", "hot", day(21), day(22), 2, 3.049, True),
            (2, "0021", "cold", day(21), day(21), 1, -2.349, False),
        ],
        game_logs=season(1, CONSTANT_POINTS + [20, 20, 20])
        + season(2, CONSTANT_POINTS + [0, 0, 20]),
    )


def test_form_follow_up(check):
    valid_follow_up_logs = season(1, [10] * 10 + [None, 4, 6, 8, None])
    null_follow_up_logs = season(2, [3] * 10 + [None] * 5)
    check(
        analytics.form_follow_up,
        [("normal", 1, 10.0, 10.0, 6.0)],
        game_logs=valid_follow_up_logs + null_follow_up_logs,
    )


def test_multi_stat_outliers(check):
    check(
        analytics.multi_stat_outliers,
        [
            (1, "points", 22, 10.909, 14.0, 2.349, "hot"),
            (1, "rebounds", 22, 9.091, 6.0, -2.349, "cold"),
        ],
        game_logs=lines(
            "points rebounds assists",
            *[(10, 10, 1)] * 9,
            *[(10, 10)] * 11,
            (20, 0),
            (20, 0),
        ),
    )


def test_shooting_efficiency(check):
    columns = "field_goals_made field_goals_att free_throws_made free_throws_att points minutes"
    games = lines(
        columns,
        (1, 4, 0, 0, 9, 18.0),
        (2, 4, 5, None, 50, 0.0),
        (None, 9, None, 3, 50, float("nan")),
    )
    check(
        analytics.shooting_efficiency, [(1, 0.375, None, None, 18.0)], game_logs=games
    )


def test_player_splits(check):
    games = (
        (day(0), "A vs. B", "W", 2),
        (day(1), "A @ B", "w", 4),
        (day(3), "A@B", "L", 6),
        (None, "A @ B", "L", None),
    )
    splits = {
        "venue": [("home", 1, 2.0), ("away", 2, 4.0), ("unknown", 1, 6.0)],
        "result": [("win", 1, 2.0), ("unknown", 1, 4.0), ("loss", 2, 6.0)],
        "rest": [("unknown", 2, 2.0), ("short", 1, 4.0), ("rested", 1, 6.0)],
    }
    expected = [
        (1, name, *row, None, None) for name, rows in splits.items() for row in rows
    ]
    check(
        analytics.player_splits,
        expected,
        game_logs=lines("game_date matchup win_loss points", *games),
    )


def test_player_stints(check):
    check(
        analytics.player_stints,
        [
            (1, 1, 7, day(0), day(2), 2, 3.0),
            (1, 2, 8, day(3), day(3), 1, None),
            (1, 3, 7, None, None, 1, 5.0),
        ],
        game_logs=lines(
            "team_id points game_date",
            (7, 2),
            (None, 90),
            (7, 4),
            (8, None),
            (7, 5, None),
        ),
    )


def test_season_highs(check):
    games = lines(
        "points rebounds blocks",
        (9, 10, None),
        (30, 10, 9),
        (30, 10, 10),
        (None, 10, 10),
    )
    check(
        analytics.season_highs,
        [(1, 30, "0001", day(1), 3, 1)],
        game_logs=games + season(2, [None]),
    )


def test_scoring_trend(check):
    check(
        analytics.scoring_trend,
        [(1, 10, 60.0, 18.0), (2, 10, None, None)],
        game_logs=season(1, [*range(0, 20, 2), None])
        + season(2, range(10), game_date=day(0))
        + season(3, range(9)),
    )


def test_teammate_with_without(check):
    points_by_player = {1: [4] * 10 + [7, 9], 2: [6] * 10, 3: [1] * 9 + [None]}
    check(
        analytics.teammate_with_without,
        [(5, 1, 2, 10, 4.0, 2, 8.0), (5, 2, 1, 10, 6.0, 0, None)],
        game_logs=[
            game
            for player_id, points in points_by_player.items()
            for game in season(player_id, points, team_id=5)
        ],
    )


def test_team_game_totals(check):
    check(
        analytics.team_game_totals,
        [
            ("g", 1, day(0), 2, "W", 2, 12, None, None),
            ("g", 2, day(2), 1, None, 2, None, None, None),
            ("h", 1, day(5), None, "L", 1, 3, None, None),
        ],
        teams=TEAMS,
        game_logs=lines(
            "game_id player_id team_id win_loss points matchup",
            ("g", 1, 1, "W", 5),
            ("g", 2, None, "l", 7, "A @ B"),
            ("g", 3, 2, "W"),
            ("g", 4, 2, "L"),
            ("g", 5, None, "L", 9, "X @ B"),
            ("h", 1, 1, "L", 3),
        ),
    )


def test_head_to_head_totals_match_standings(check):
    team_logs = lines(
        "team_id win_loss", *[(1, "W")] * 10, (1, "L"), (1, None), (1, "L")
    )
    opponent_logs = lines(
        "player_id team_id win_loss", (2, 2, "L"), (2, 2, "W"), (2, 2, None)
    )
    expected_standings = [
        (1, "Team 1", 10, 2, 10 / 12, 8, -2),
        (2, "Team 2", 1, 1, 0.5, 1, 1),
    ]
    check(
        analytics.team_standings,
        expected_standings,
        teams=TEAMS,
        game_logs=team_logs + opponent_logs,
    )
    check(
        analytics.head_to_head,
        [(1, 2, 3, 0), (1, None, 7, 2), (2, 1, 1, 1)],
        game_logs=team_logs + opponent_logs,
    )


def test_team_leaders(check):
    points_by_player = {
        1: [5] * 10,
        2: [7] * 10,
        3: [5] * 11,
        4: [5] * 10,
        5: [9] * 9 + [None],
        6: [9] * 10,
    }
    check(
        analytics.team_leaders,
        [
            (1, "points", 1, 2, "P2", 10, 7.0),
            (1, "points", 2, 1, "P1", 10, 5.0),
            (1, "points", 3, 3, "P3", 11, 5.0),
        ],
        teams=TEAMS,
        players=players(1, 2, 3, 4, 5),
        game_logs=[
            game
            for player_id, points in points_by_player.items()
            for game in season(player_id, points, team_id=1)
        ],
    )


def test_team_form(check):
    check(
        analytics.team_form,
        [(1, 22, 10.909, 14.0, 2.349, "hot"), (4, 10, 3.0, 3.0, None, "normal")],
        teams=TEAMS,
        game_logs=season(1, [10] * 22, team_id=1)
        + season(2, [None] * 20 + [10, 10], matchup="A @ B")
        + season(3, [3] * 9, team_id=3)
        + season(4, [3] * 10, team_id=4),
    )


def test_opponent_allowed(check):
    games = lines(
        "game_id player_id matchup points",
        ("g", 1, "A @ B", 4),
        ("g", 2, "B"),
        ("h", 1, "A @ b", 9),
        ["i"],
    )
    check(
        analytics.opponent_allowed,
        [(2, "Team 2", 1, 2, 4.0, None, None)],
        teams=TEAMS,
        game_logs=games,
    )


def test_team_month_rollup(check):
    october = datetime.date(2024, 10, 1)
    november = datetime.date(2024, 11, 1)
    check(
        analytics.team_month_rollup,
        [
            ("team_month", 7, october, 1, 1, 4, 4.0),
            ("team_month", 7, november, 1, 1, None, None),
            ("team", 7, None, 1, 2, 4, 4.0),
            ("month", None, october, 1, 1, 4, 4.0),
            ("month", None, november, 1, 1, None, None),
            ("all", None, None, 1, 2, 4, 4.0),
        ],
        game_logs=lines(
            "team_id game_date points",
            (7, day(9), 4),
            (7, day(10)),
            (7, None, 9),
            (None, day(9), 9),
        ),
    )
