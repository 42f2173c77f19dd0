"""Tests for the daily rebuild: restarts, failure handling and strict validation."""

from unittest.mock import Mock

import pytest

from hoopledger.plans import steps
from hoopledger.plans.refresh import Rebuild, StepFailed, read_run_history
from hoopledger.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    OUTLIERS,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    STORED_TABLES,
)
from hoopledger.sources.files import read_tables
from hoopledger.sources.service import RecordedService
from hoopledger.sources.store import Transaction
from tests.helpers import (
    assert_same_rows,
    make_raw_game_log,
    collect_sorted_rows,
    create_table_df,
)


def create_small_rebuild(store, *rows):
    spark = store.spark
    return Rebuild.from_landed(
        store,
        create_table_df(spark, RAW_TEAMS, [{"id": 5, "abbreviation": "AAA"}]),
        create_table_df(
            spark,
            RAW_PLAYERS,
            [{"id": 1, "is_active": True}, {"id": 2, "is_active": False}],
        ),
        create_table_df(spark, RAW_GAME_LOGS, rows),
    )


def test_resumed_run_skips_completed_steps_and_matches_uninterrupted_run(
    spark, store, tiny_dir, monkeypatch
):
    rebuild = Rebuild.from_landed(
        store, *read_tables(spark, tiny_dir, RAW_TEAMS, RAW_PLAYERS, RAW_GAME_LOGS)
    )
    uninterrupted_run = rebuild.run("monday")
    expected = store.snapshot()

    rebuild.run("tuesday", stop_after=ROLLING_STATS)
    assert all(
        store.snapshot().folders(table) == expected.folders(table)
        for table in STORED_TABLES
    )

    written_tables = []
    original_write = Transaction._write

    def record_and_write(tx, table, *args):
        written_tables.append(table)
        return original_write(tx, table, *args)

    monkeypatch.setattr(Transaction, "_write", record_and_write)
    resumed_run = rebuild.run("tuesday")
    assert written_tables == [SEASON_SUMMARY, OUTLIERS]
    assert resumed_run.counts == uninterrupted_run.counts
    for table in STORED_TABLES:
        assert store.snapshot().folders(table) != expected.folders(table)
        assert_same_rows(
            collect_sorted_rows(store.read(table)),
            collect_sorted_rows(expected.read(table)),
        )
    assert [run.outcome for run in read_run_history(store).collect()] == [
        "succeeded",
        "stopped",
        "succeeded",
    ]

    latest_folders = store.snapshot().folders(GAME_LOGS)
    rebuild.run("monday")
    assert store.snapshot().folders(GAME_LOGS) == latest_folders


def test_failed_run_reports_step_publishes_nothing_and_retries_without_refetch(
    spark, seeded, tiny_dir, monkeypatch
):
    raw_teams, raw_players, responses = read_tables(
        spark, tiny_dir, RAW_TEAMS, RAW_PLAYERS, API_RESPONSES
    )
    service = Mock(wraps=RecordedService(responses))
    rebuild = Rebuild.from_service(seeded, raw_teams, raw_players, service)
    folders_before = seeded.snapshot().folders(GAME_LOGS)
    assert read_run_history(seeded).isEmpty()

    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="load_game_logs"
    ):
        patch.setattr(
            steps, "load_answers", Mock(side_effect=OSError("the disk is full"))
        )
        rebuild.run("today")
    assert seeded.snapshot().folders(GAME_LOGS) == folders_before
    (run,) = read_run_history(seeded).collect()
    assert (run.outcome, run.failed_step) == ("failed", "load_game_logs")
    assert "the disk is full" in run.error and run.elapsed_seconds > 0

    assert rebuild.run("today").outcome == "succeeded"
    assert service.call.call_count == 1


def test_strict_run_publishes_valid_input_and_leaves_tables_unchanged_on_invalid_input(
    store,
):
    valid_rows = [
        make_raw_game_log(1, matchup="AAA @ BBB"),
        make_raw_game_log(2, player_id=2, game_date="inactive, so never read"),
    ]
    assert create_small_rebuild(store, *valid_rows).run_strict().outcome == "succeeded"
    assert collect_sorted_rows(store.read(GAME_LOGS), "player_id", "team_id") == [
        (1, 5)
    ]
    published_folders = [store.snapshot().folders(table) for table in STORED_TABLES]

    run = create_small_rebuild(
        store, *valid_rows, make_raw_game_log(3, game_id="same day")
    ).run_strict()
    assert [
        (run.status_of(step), bad_row_count)
        for step, bad_row_count in run.bad_rows.items()
    ] == [
        ("ok", 0),
        ("ok", 0),
        ("failed", 2),
        ("skipped", 0),
    ]
    assert [
        store.snapshot().folders(table) for table in STORED_TABLES
    ] == published_folders
    assert read_run_history(store).collect()[-1].failed_step == "compute_metrics"
