"""Batch boundaries, restarts and replayed batches must not change what the streaming jobs store."""

import datetime
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from hoopledger.analytics import metrics, reports
from hoopledger.analytics import sql as analytics_sql
from hoopledger.cli import main
from hoopledger.ingest import sql as ingest_sql
from hoopledger.ingest.box_scores import REJECTED_GAME_LOGS, read_landed
from hoopledger.plans import steps
from hoopledger.plans.dashboard import TEAM_COMPARISON
from hoopledger.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    OUTLIERS,
    PLAYERS,
    RAW_GAME_LOGS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    TEAMS,
)
from hoopledger.sources.files import Folder, read_table
from hoopledger.sources.store import Store
from hoopledger.streaming import alerts, change_feed, incremental, monitors, sql
from hoopledger.streaming.feed import simulate_deliveries
from tests.helpers import (
    assert_matches_sql,
    make_raw_game_log,
    collect_sorted_rows,
    input_records_per_stage,
    season,
    create_table_df,
)

JOBS = {
    "box_scores": (
        RAW_GAME_LOGS,
        "seq",
        partial(incremental.follow_box_scores, views=incremental.ALL_VIEWS),
        [
            (
                ROLLING_STATS,
                analytics_sql.over(
                    sql.INCREMENTAL_GAME_LOGS, analytics_sql.ROLLING_STATS
                ),
            ),
            (
                OUTLIERS,
                analytics_sql.over(
                    sql.INCREMENTAL_GAME_LOGS, analytics_sql.PLAYER_OUTLIERS
                ),
            ),
            (TEAM_COMPARISON, sql.INCREMENTAL_TEAM_COMPARISON),
            (
                REJECTED_GAME_LOGS,
                f"SELECT r.*, reason FROM raw_game_logs r JOIN ({ingest_sql.REJECTED_GAME_LOGS}) USING (seq)",
            ),
        ],
    ),
    "change_feed": (
        RAW_GAME_LOGS,
        "seq",
        change_feed.follow_changes,
        [(change_feed.CHANGE_FEED, sql.CHANGED_ROWS)],
    ),
    "feed_hours": (
        RAW_GAME_LOGS,
        "hash(seq)",
        monitors.follow_feed_hours,
        [(monitors.FEED_HOURS, sql.FEED_HOURS)],
    ),
    "fetch_health": (
        API_RESPONSES,
        "hash(request_id)",
        monitors.follow_fetch_health,
        [(monitors.FETCH_HEALTH, sql.FETCH_HEALTH)],
    ),
}


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def run_with_crash_after_commit(monkeypatch, job, run_job):
    """Run a job and crash it between the store commit and Spark's checkpoint, so that Spark replays the batch."""
    original_add_json = Folder.add_json

    def add_json_then_crash(folder, name, content):
        original_add_json(folder, name, content)
        if job in content["marks"]:
            raise ConnectionError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Folder, "add_json", add_json_then_crash)
        run_job()


@pytest.mark.parametrize("job", JOBS)
def test_output_is_exactly_once_after_crash_and_batch_replay(
    spark, seeded, tiny_dir, landing, monkeypatch, job
):
    source_table, order_expr, run_job, expected_outputs = JOBS[job]
    deliveries = simulate_deliveries(
        read_table(spark, tiny_dir, source_table), landing, expr(order_expr), 2
    )
    next(deliveries)
    run_with_crash_after_commit(monkeypatch, job, lambda: run_job(seeded, landing))
    next(deliveries)
    run_job(seeded, landing)
    for table, expected_sql in expected_outputs:
        assert_matches_sql(seeded.read(table), expected_sql, tiny_dir)

    files_before = sorted(Path(seeded.root).glob("[ct]*/*"))
    run_job(seeded, landing)
    assert sorted(Path(seeded.root).glob("[ct]*/*")) == files_before


@pytest.mark.parametrize("job", JOBS)
def test_lost_checkpoint_does_not_double_count(spark, seeded, tiny_dir, landing, job):
    source_table, _, run_job, expected_outputs = JOBS[job]
    read_table(spark, tiny_dir, source_table).write.parquet(landing)
    run_job(seeded, landing)
    restored_store = Store(spark, f"{seeded.root}-restored")
    shutil.copytree(
        seeded.root, restored_store.root, ignore=shutil.ignore_patterns("checkpoints")
    )
    run_job(restored_store, landing)
    for table, expected_sql in expected_outputs:
        assert_matches_sql(restored_store.read(table), expected_sql, tiny_dir)


def test_alerts_handle_crash_and_intraday_batch_boundary(
    spark, seeded, tiny_dir, landing, monkeypatch
):
    deliveries = simulate_deliveries(
        read_table(spark, tiny_dir, RAW_GAME_LOGS), landing, col("seq"), 2
    )
    next(deliveries)
    run_job = partial(alerts.follow_status_alerts, seeded, landing)
    run_with_crash_after_commit(monkeypatch, "status_alerts", run_job)
    next(deliveries)
    for _ in range(2):
        run_job()
    alerts.close_pending_day(seeded)
    assert_matches_sql(seeded.read(alerts.STATUS_ALERTS), sql.STATUS_ALERTS, tiny_dir)


@pytest.fixture
def two_players(spark, store):
    """Return a store where player 1 has ten games (the minimum for form classification) and player 2 has thirty."""
    with store.transaction() as tx:
        tx.replace(
            PLAYERS,
            create_table_df(spark, PLAYERS, [{"player_id": 1}, {"player_id": 2}]),
        )
        tx.replace(
            TEAMS,
            create_table_df(
                spark, TEAMS, ({"team_id": n, "full_name": f"Team {n}"} for n in (1, 2))
            ),
        )
        tx.replace(
            GAME_LOGS,
            create_table_df(
                spark, GAME_LOGS, season(1, range(10)) + season(2, [9, 11] * 15)
            ),
        )
        steps.create_tables(tx)
    return store


def append_to_landing(spark, landing, *rows):
    create_table_df(spark, RAW_GAME_LOGS, rows).coalesce(1).write.mode(
        "append"
    ).parquet(landing)


def read_latest_write(store, table):
    return store.spark.read.parquet(store.path(store.snapshot().folders(table)[-1]))


def test_correction_rewrites_only_affected_rows(spark, two_players, landing):
    append_to_landing(spark, landing, make_raw_game_log(1, game_id="0007", pts=None))
    incremental.incremental_refresh(two_players, landing)
    assert collect_sorted_rows(
        read_latest_write(two_players, GAME_LOGS), "player_id", "game_id"
    ) == [(1, "0007")]
    assert collect_sorted_rows(
        read_latest_write(two_players, ROLLING_STATS), "game_id"
    ) == [("0007",), ("0008",), ("0009",)]
    assert collect_sorted_rows(
        read_latest_write(two_players, SEASON_SUMMARY), "player_id", "games_played"
    ) == [(1, 9)]
    assert collect_sorted_rows(two_players.read(OUTLIERS), "player_id") == [(2,)]


def test_late_or_duplicate_rows_do_not_overwrite_newer_correction(
    spark, two_players, landing
):
    original = make_raw_game_log(1, game_id="new", pts=1)
    correction = make_raw_game_log(5, game_id="new", pts=5)
    late_rows = [
        make_raw_game_log(2, game_id="new", pts=2),
        make_raw_game_log(3, game_id="other", pts=3),
    ]
    for batch in ([original, correction], [original, *late_rows]):
        append_to_landing(spark, landing, *batch)
        incremental.follow_box_scores(two_players, landing)
        change_feed.follow_changes(two_players, landing)
    assert collect_sorted_rows(
        two_players.read(GAME_LOGS).filter("game_id > '9'"), "points"
    ) == [(3,), (5,)]
    assert collect_sorted_rows(
        two_players.read(change_feed.CHANGE_FEED), "seq", "revision"
    ) == [(1, 1), (3, 1), (5, 2)]
    assert collect_sorted_rows(
        two_players.read(change_feed.LATE_ROWS), "seq", "points", "overtaken_by"
    ) == [(2, 2, 5)]


@pytest.mark.parametrize("max_files", [None, 1])
def test_rows_apply_in_seq_order_regardless_of_arrival_order_and_batch_size(
    spark, two_players, landing, max_files
):
    initial_values = {"game_date": "OCT 24, 2024", "team_id": 1, "stl": 1}
    later_values = {"game_date": "MAR 05, 2025", "team_id": 2, "stl": 2}
    rows = [
        make_raw_game_log(seq, pts=pts, **(later_values if seq > 1 else initial_values))
        for seq, pts in enumerate([10, 10, 20, 10], 1)
    ]
    for file_rows in (rows[1::2], rows[::2]):
        append_to_landing(spark, landing, *file_rows)
    incremental.follow_box_scores(
        two_players, landing, incremental.ALL_VIEWS, max_files
    )
    change_feed.follow_changes(two_players, landing, max_files)

    logs = two_players.read(GAME_LOGS)
    stored_rows = collect_sorted_rows(
        logs.filter("game_id = '01'"), "game_date", "team_id", "steals", "points"
    )
    assert stored_rows == [(datetime.date(2024, 10, 24), 1, 1, 10)]
    assert collect_sorted_rows(two_players.read(ROLLING_STATS)) == collect_sorted_rows(
        metrics.rolling_stats(logs)
    )
    assert collect_sorted_rows(two_players.read(OUTLIERS)) == collect_sorted_rows(
        metrics.classify_form_from_games(logs)
    )
    assert collect_sorted_rows(two_players.read(TEAM_COMPARISON)) == [
        ("Team 1", 1, 10.0, 10)
    ]
    changes = collect_sorted_rows(
        two_players.read(change_feed.CHANGE_FEED), "seq", "revision", "points"
    )
    assert (
        changes == [(1, 1, 10), (3, 2, 20), (4, 3, 10)]
        and two_players.read(change_feed.LATE_ROWS).isEmpty()
    )


@pytest.mark.parametrize("faulty", ["a", "b [1]", "c"])
def test_load_fails_if_any_file_is_missing_required_column(
    spark, two_players, landing, faulty
):
    Path(landing).mkdir()
    for seq, name in enumerate(["a", "b [1]", "c"]):
        arrow_table = create_table_df(
            spark,
            RAW_GAME_LOGS,
            [make_raw_game_log(seq, game_id="0007", pts=30, reb=-(2**31) + 1)],
        ).toArrow()
        pq.write_table(
            arrow_table.drop_columns("pts" if name == faulty else "team_id"),
            f"{landing}/{name}.parquet",
        )
    folders_before = two_players.snapshot().folders(GAME_LOGS)

    with pytest.raises(ValueError, match="lack the columns: pts"):
        read_landed(spark, landing)
    with pytest.raises(StreamingQueryException, match="lack the columns: pts"):
        incremental.follow_box_scores(two_players, landing)
    assert two_players.snapshot().folders(GAME_LOGS) == folders_before
    assert (
        collect_sorted_rows(
            read_landed(spark, f"{landing}/[!{faulty[0]}]*"), "pts", "team_id"
        )
        == [(30, None)] * 2
    )


def test_single_player_correction_avoids_full_scan_and_rewrite(spark, store, landing):
    games = spark.range(400_000, numPartitions=20).selectExpr(
        "id % 2000 AS player_id",
        "string(id div 2000) AS game_id",
        "id % 2000 % 50 AS team_id",
        "id % 7 AS points",
    )
    with store.transaction() as tx:
        steps.create_tables(tx)
        for table, df in (
            (GAME_LOGS, games),
            (PLAYERS, games.select("player_id")),
            (TEAMS, games.select("team_id")),
        ):
            tx.replace(
                table,
                tx.read(table).unionByName(df.distinct(), allowMissingColumns=True),
            )
    append_to_landing(spark, landing)
    incremental.follow_box_scores(store, landing, incremental.ALL_VIEWS)

    append_to_landing(
        spark, landing, make_raw_game_log(1, player_id=777, game_id="99", pts=50)
    )
    with input_records_per_stage(spark) as records_read:
        incremental.follow_box_scores(store, landing, incremental.ALL_VIEWS)
    assert sum(records_read) < 400_000 / 5
    for table in (
        GAME_LOGS,
        ROLLING_STATS,
        SEASON_SUMMARY,
        OUTLIERS,
        incremental.ROSTER_TOTALS,
    ):
        assert collect_sorted_rows(read_latest_write(store, table), "player_id") == [
            (777,)
        ]
    expected = reports.team_comparison(store.read(GAME_LOGS), store.read(TEAMS))
    assert collect_sorted_rows(store.read(TEAM_COMPARISON)) == collect_sorted_rows(
        expected
    )


def test_max_files_splits_run_into_multiple_batches(spark, two_players, landing):
    for seq, points in enumerate([1, 1, 2]):
        append_to_landing(spark, landing, make_raw_game_log(seq, pts=points))
    change_feed.follow_changes(two_players, landing, max_files=1)
    assert two_players.snapshot().marks["change_feed"]["batch"] == 2
    assert collect_sorted_rows(
        two_players.read(change_feed.CHANGE_FEED), "seq", "revision"
    ) == [(0, 1), (2, 2)]


def test_views_are_rebuilt_after_another_job_modifies_game_logs(
    spark, two_players, landing
):
    append_to_landing(spark, landing)
    incremental.incremental_refresh(two_players, landing)
    with two_players.transaction() as tx:
        tx.replace(GAME_LOGS, create_table_df(spark, GAME_LOGS, season(2, [4, 6])))
    incremental.incremental_refresh(two_players, landing)
    assert collect_sorted_rows(two_players.read(SEASON_SUMMARY)) == collect_sorted_rows(
        metrics.season_summary(two_players.read(GAME_LOGS))
    )


def test_alerts_are_emitted_at_day_close_with_fetch_date(spark, two_players, landing):
    def ingest_last_five_games(first_seq, points, day=10):
        values = {
            "player_id": 2,
            "pts": points,
            "fetched_at": datetime.datetime(2025, 3, day, 9),
        }
        append_to_landing(
            spark,
            landing,
            *(
                make_raw_game_log(first_seq + n, game_id=f"{25 + n:04d}", **values)
                for n in range(5)
            ),
        )
        assert main(["follow", two_players.root, landing, "--job", "alerts"]) == 0

    def close_day():
        assert main(["close-day", two_players.root]) == 0
        return collect_sorted_rows(
            two_players.read(alerts.STATUS_ALERTS),
            "run_date",
            "old_status",
            "new_status",
        )

    ingest_last_five_games(10, points=40)
    ingest_last_five_games(20, points=10)
    assert close_day() == []

    ingest_last_five_games(30, points=40)
    assert close_day() == []
    ingest_last_five_games(40, points=40, day=14)
    assert close_day() == [(datetime.date(2025, 3, 14), "normal", "hot")]
