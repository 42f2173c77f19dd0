"""Loads with too many keys to broadcast produce exact results without shuffling or rewriting most stored game logs.

The league data and API responses in these tests are synthetic.
"""

import datetime
import json
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, count, to_json

from hoopledger.analytics import sql as analytics_sql
from hoopledger.ingest import answers, audits
from hoopledger.operators.sieve import split_by_bloom_filter, bloom_filter_join
from hoopledger.plans import queries, steps
from hoopledger.plans import sql as plans_sql
from hoopledger.plans.dashboard import TEAM_COMPARISON
from hoopledger.schemas import (
    API_RESPONSES,
    BOX_SCORE_FIELDS,
    GAME_LOGS,
    OUTLIERS,
    PLAYERS,
    RAW_GAME_LOGS,
    ROLLING_STATS,
    TEAMS,
)
from hoopledger.session import settings
from hoopledger.sources.files import read_table
from hoopledger.sources.service import RecordedService
from hoopledger.streaming import alerts, incremental
from hoopledger.streaming import sql as streaming_sql
from tests.helpers import (
    assert_matches_sql,
    day,
    make_raw_game_log,
    collect_sorted_rows,
    shuffle_records_per_stage,
    season,
    stage_figures,
    create_table_df,
)
from tests.hostile_season import write_tables

PLAYER_IDS, DAYS = range(100), 150
NUM_GAME_LOGS = len(PLAYER_IDS) * DAYS


def make_api_response(player_id: int, games: list[dict]) -> dict:
    """Build an API response with a player's season, followed by a correction to the first game and one new game."""
    rows = [
        game | {"game_date": game["game_date"] and f"{game['game_date']:%b %d, %Y}"}
        for game in (*games, games[0] | {"points": 99}, games[1] | {"game_id": "new"})
    ]
    row_set = [[row.get(f.name) for f in BOX_SCORE_FIELDS] for row in rows]
    body = json.dumps(
        {
            "resultSets": [
                {"headers": [f.header for f in BOX_SCORE_FIELDS], "rowSet": row_set}
            ]
        }
    )
    return {
        "request_id": player_id,
        "player_id": player_id,
        "season": "2024-25",
        "http_status": 200,
        "body": body,
    }


def generate_league_tables() -> dict[str, list[dict]]:
    """Generate the input tables for a synthetic league.

    The raw batch has two new games per player, a correction to a random stored game for every third player,
    and a late-arriving game for every tenth.
    """
    rng, games, raw_logs = random.Random(0), [], []
    for player_id in PLAYER_IDS:
        matchup = f"T{player_id % 5} @ X"
        for game in season(
            player_id,
            [rng.choice([None, *range(30)]) for _ in range(DAYS)],
            matchup=matchup,
        ):
            game["team_id"] = player_id % 5 if rng.random() > 0.05 else None
            games.append(game | ({"game_date": None} if rng.random() < 0.002 else {}))
        day_by_game_id = {
            f"{n:04d}": n
            for n in (DAYS, DAYS + 1, *rng.sample(range(DAYS), player_id % 3 == 0))
        }
        day_by_game_id |= {"late": rng.randrange(DAYS)} if player_id % 10 == 0 else {}
        for game_id, n in day_by_game_id.items():
            values = {
                "player_id": player_id,
                "game_id": game_id,
                "game_date": f"{day(n):%b %d, %Y}",
                "matchup": matchup,
            }
            fetched_at = datetime.datetime(2025, 4, 1 + n % 2, 9)
            raw_logs.append(
                make_raw_game_log(
                    len(raw_logs),
                    pts=rng.randrange(70),
                    fetched_at=fetched_at,
                    **values,
                )
            )
    return {
        "teams": [
            {"team_id": n, "abbreviation": f"T{n}", "full_name": f"Team {n}"}
            for n in range(5)
        ],
        "players": [{"player_id": n, "is_active": True} for n in PLAYER_IDS],
        "game_logs": games,
        "raw_game_logs": raw_logs,
        "api_responses": [
            make_api_response(n, games[n * DAYS : (n + 1) * DAYS]) for n in PLAYER_IDS
        ],
    }


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("league"), generate_league_tables())


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1024}):
        yield


@pytest.fixture
def stored(spark, league):
    return steps.create_seeded_store(spark, league, TEAMS, PLAYERS, GAME_LOGS)


def measure_micro_batch_shuffle(store, data_dir, landing_dir, views) -> list[int]:
    """Initialize the views, load the raw game logs, and return the number of records shuffled by each load stage."""
    raw_df = read_table(store.spark, data_dir, RAW_GAME_LOGS)
    incremental.follow_box_scores(store, str(landing_dir), views)
    raw_df.write.mode("append").parquet(str(landing_dir))
    with shuffle_records_per_stage(store.spark) as shuffle_counts:
        incremental.follow_box_scores(store, str(landing_dir), views)
    return shuffle_counts


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_bloom_filter_join_matches_regular_join_with_null_and_duplicate_keys(
    spark, how
):
    left_df = spark.range(6000).selectExpr("nullif(id % 5000, 7) AS key", "id AS value")
    right_df = spark.range(400).selectExpr(
        "int(nullif(id % 300 * 7, 0)) AS key", "id AS found"
    )
    assert collect_sorted_rows(
        bloom_filter_join(left_df, right_df, ["key"], how, 400)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))
    assert (
        split_by_bloom_filter(left_df, right_df.select("key"), 400)[0]
        .agg(count("*"))
        .first()[0]
        < 600
    )


def test_batch_for_all_players_shuffles_only_games_in_affected_windows(
    stored, league, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LISTED_VALUES", 10, raising=False)
    shuffle_counts = measure_micro_batch_shuffle(
        stored, league, tmp_path, [incremental.ROLLING_VIEW, incremental.FORM_VIEW]
    )
    assert max(shuffle_counts) < NUM_GAME_LOGS / 2
    for table, sql in (
        (ROLLING_STATS, analytics_sql.ROLLING_STATS),
        (OUTLIERS, analytics_sql.PLAYER_OUTLIERS),
    ):
        assert_matches_sql(
            stored.read(table),
            analytics_sql.over(streaming_sql.INCREMENTAL_GAME_LOGS, sql),
            league,
        )


def test_team_comparison_update_avoids_full_table_shuffle(stored, league, tmp_path):
    assert (
        sum(
            measure_micro_batch_shuffle(
                stored, league, tmp_path, [incremental.TEAM_VIEW]
            )
        )
        < NUM_GAME_LOGS / 2
    )
    assert_matches_sql(
        stored.read(TEAM_COMPARISON), streaming_sql.INCREMENTAL_TEAM_COMPARISON, league
    )


def test_large_team_id_backfill_avoids_patch_and_full_table_shuffle(spark, stored):
    expected = collect_sorted_rows(
        stored.read(GAME_LOGS).withColumn("team_id", col("player_id") % 5)
    )
    with shuffle_records_per_stage(spark) as shuffle_counts, stored.transaction() as tx:
        steps.backfill_team_ids(tx)
    assert (
        sum(shuffle_counts) < NUM_GAME_LOGS / 2
        and len(stored.snapshot().folders(GAME_LOGS)) == 1
    )
    assert collect_sorted_rows(stored.read(GAME_LOGS)) == expected


def test_reconciliation_shuffles_each_side_once(spark, league):
    logs_df = read_table(spark, league, GAME_LOGS)
    source_df = logs_df.filter(
        "player_id > 0 AND (player_id != 5 OR game_id != '0007')"
    )
    with shuffle_records_per_stage(spark) as shuffle_counts:
        actual = collect_sorted_rows(audits.reconciliation(logs_df, source_df))
    assert actual == [("0007", 5, "surplus", None, False)]
    assert sum(shuffle_counts) < 2.2 * NUM_GAME_LOGS


def test_reconciliation_detects_mismatches_across_int_range(spark):
    values = [None, 0, 1, -127, -128, 127, 128, 256, -(2**31), 2**31 - 1]
    cases = list(
        product(
            ["points", "field_goals_made", "field_goals_att", "plus_minus"],
            values,
            values,
        )
    )
    stored_df, source_df = (
        create_table_df(
            spark,
            GAME_LOGS,
            (
                {"game_id": "01", "player_id": n, c[0]: c[side]}
                for n, c in enumerate(cases)
            ),
        )
        for side in (1, 2)
    )
    expected = [
        (n, column)
        for n, (column, stored_value, source_value) in enumerate(cases)
        if stored_value != source_value
    ]
    assert (
        collect_sorted_rows(
            audits.reconciliation(stored_df, source_df),
            "player_id",
            "differing_columns",
        )
        == expected
    )


def test_upsert_reports_outcomes_without_shuffling_unaffected_games(spark, league):
    with shuffle_records_per_stage(spark) as shuffle_counts:
        assert_matches_sql(
            queries.upsert_game_logs(spark, league),
            plans_sql.UPSERTED_GAME_LOGS,
            league,
        )
    assert sum(shuffle_counts) < NUM_GAME_LOGS / 2


def test_parsed_entries_are_written_once_when_dimensions_are_too_large_to_broadcast(
    spark, stored, league
):
    with stage_figures(
        spark, "outputRecords"
    ) as output_counts, stored.transaction() as tx:
        steps.fetch_responses(
            tx,
            tx.read(PLAYERS),
            RecordedService(read_table(spark, league, API_RESPONSES)),
        )
        counts = steps.load_answers(tx)
    num_entries = counts["rows_applied"] + counts["rows_rejected"]
    assert (
        num_entries == NUM_GAME_LOGS + 2 * len(PLAYER_IDS)
        and output_counts.count(num_entries) == 1
    )


def test_quarantine_replay_with_table_rewrite_shuffles_only_updated_games(
    spark, tmp_path
):
    tables = generate_league_tables()
    for game in tables["game_logs"][::4]:
        game["team_id"] = None
    tables["raw_players"] = [{"id": n, "is_active": True} for n in PLAYER_IDS[::4]]
    data_dir = write_tables(tmp_path, tables)
    with shuffle_records_per_stage(spark) as shuffle_counts:
        assert_matches_sql(
            queries.replay_quarantine(spark, data_dir),
            plans_sql.REPLAYED_QUARANTINE,
            data_dir,
        )
    assert max(shuffle_counts) < NUM_GAME_LOGS / 2


def test_closing_alert_days_does_not_shuffle_player_history(
    spark, stored, league, tmp_path
):
    with stored.transaction() as tx:
        alerts.initialize_alerts(tx, tx.read(GAME_LOGS))
    read_table(spark, league, RAW_GAME_LOGS).write.mode("append").parquet(str(tmp_path))
    with shuffle_records_per_stage(spark) as shuffle_counts:
        alerts.follow_status_alerts(stored, str(tmp_path))
        alerts.close_pending_day(stored)
    assert max(shuffle_counts) < NUM_GAME_LOGS / 2
    assert_matches_sql(
        stored.read(alerts.STATUS_ALERTS), streaming_sql.STATUS_ALERTS, league
    )


def test_full_season_fetch_merges_only_new_and_corrected_games(spark, stored, league):
    with stage_figures(
        spark, "outputRecords"
    ) as output_counts, stored.transaction() as tx:
        steps.fetch_responses(
            tx,
            tx.read(PLAYERS),
            RecordedService(read_table(spark, league, API_RESPONSES)),
        )
        steps.load_answers(tx)
    assert sum(output_counts) < 1.5 * NUM_GAME_LOGS
    assert_matches_sql(stored.read(GAME_LOGS), plans_sql.LOADED_GAME_LOGS, league)


def test_in_place_response_selection_matches_ranked_selection(spark):
    status_sequences = [[], [200], [500], [500, 200], [200, 200], [500, 500, 500, 200]]
    attempts = [
        (n, status)
        for n in [*range(60), None]
        for status in status_sequences[1 if n is None else n % len(status_sequences)]
    ]
    valid_response = make_api_response(0, season(0, [1, 2]))
    rows = (
        valid_response | {"request_id": i, "player_id": n, "http_status": status}
        for i, (n, status) in enumerate(attempts)
    )
    responses_df = create_table_df(spark, API_RESPONSES, rows).selectExpr(
        "*", "request_id AS turn"
    )
    requested_df = create_table_df(
        spark, PLAYERS, ({"player_id": n} for n in [*range(40), 1, None])
    ).select("player_id")
    in_place, ranked = (
        collect_sorted_rows(
            select_responses(requested_df, responses_df).withColumn(
                "entries", to_json("entries")
            )
        )
        for select_responses in (answers.accepted_in_place, answers.accepted_answers)
    )
    assert in_place == ranked
