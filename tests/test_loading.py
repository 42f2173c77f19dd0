"""Tests for the quarantine behavior and idempotency of individual load steps."""

import pytest

from hoopledger.ingest import box_scores, lists
from hoopledger.plans import steps, stepwise
from hoopledger.schemas import (
    GAME_LOGS,
    PLAYERS,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
    SEASON_SUMMARY,
    STORED_TABLES,
    TEAMS,
)
from hoopledger.sources.files import read_table, read_tables
from tests.helpers import make_raw_game_log, collect_sorted_rows, create_table_df


def test_rejected_dimension_records_are_quarantined_with_reasons(spark, store):
    records = [
        (1, "Ada"),
        (1, "Ada"),
        (2, "Bo"),
        (2, None),
        (3, "x" * 101),
        (4, "é" * 100),
        (None, "Cy"),
    ]
    raw_df = create_table_df(
        spark,
        RAW_PLAYERS,
        ({"id": player_id, "full_name": name} for player_id, name in records),
    )
    with store.transaction() as tx:
        assert steps.load_dimension(tx, PLAYERS, raw_df) == {
            "players": 2,
            "rejected_players": 4,
        }
    assert collect_sorted_rows(store.read(PLAYERS), "player_id") == [(1,), (4,)]
    assert collect_sorted_rows(
        store.read(lists.REJECTED_RECORDS[PLAYERS.name]), "player_id", "reason"
    ) == [
        (2, "conflicting_records"),
        (2, "conflicting_records"),
        (3, "too_long"),
        (None, "null_key"),
    ]
    assert lists.count_constraint_violations(raw_df, PLAYERS) == 6


def test_dimensions_can_be_read_from_json_lines(spark, tmp_path):
    (tmp_path / "raw_players.json").write_text(
        '{"id": 7, "is_active": true, "full_name": "Ada", "height": 2}\n'
    )
    assert collect_sorted_rows(
        lists.accepted_records(
            read_table(spark, str(tmp_path), RAW_PLAYERS, "json"), PLAYERS
        )
    ) == [(7, "Ada", True)]


def test_landing_files_may_omit_team_id_but_not_required_columns(spark, tmp_path):
    raw_df = create_table_df(
        spark, RAW_GAME_LOGS, [make_raw_game_log(1, team_id=7, pts=3)]
    )
    raw_df.drop("team_id", "fg_pct").write.parquet(str(tmp_path / "fine"))
    raw_df.drop("pts", "wl").write.parquet(str(tmp_path / "short"))

    for valid_df in (
        raw_df.drop("team_id"),
        box_scores.read_landed(spark, str(tmp_path / "fine")),
    ):
        assert collect_sorted_rows(
            box_scores.accepted_rows(box_scores.normalize(valid_df)),
            "team_id",
            "points",
        ) == [(None, 3)]
    with pytest.raises(ValueError, match="wl, pts"):
        box_scores.read_landed(spark, str(tmp_path / "short"))
    with pytest.raises(ValueError, match="reb"):
        box_scores.normalize(raw_df.drop("reb"))


def test_reloading_same_rows_is_idempotent(spark, seeded, tiny_dir):
    raw_df = read_table(spark, tiny_dir, RAW_GAME_LOGS)
    folders = []
    for _ in range(2):
        with seeded.transaction() as tx:
            steps.load_landed(tx, raw_df)
            counts = steps.backfill_team_ids(tx)
        folders.append(seeded.snapshot().folders(GAME_LOGS))
    assert folders[0] == folders[1] and counts == {"rows_backfilled": 0}

    quarantined_df = seeded.read(box_scores.REJECTED_GAME_LOGS).drop("reason")
    assert not quarantined_df.isEmpty() and quarantined_df.exceptAll(raw_df).isEmpty()


def test_quarantine_replay_applies_rows_in_sequence_order_and_is_idempotent(
    spark, store
):
    with store.transaction() as tx:
        tx.replace(PLAYERS, create_table_df(spark, PLAYERS, [{"player_id": 1}]))
        steps.create_tables(tx)
    game_versions = [
        make_raw_game_log(1, team_id=7, pts=1, stl=1),
        make_raw_game_log(2, pts=2, stl=2),
    ]
    stepwise.load_landed(
        store,
        create_table_df(
            spark,
            RAW_GAME_LOGS,
            [*game_versions, make_raw_game_log(3, player_id=9, team_id=8)],
        ),
    )
    with store.transaction() as tx:
        steps.insert_missing_dimension_rows(
            tx, TEAMS, create_table_df(spark, TEAMS, [{"team_id": 7}])
        )
        steps.insert_missing_dimension_rows(
            tx,
            PLAYERS,
            create_table_df(spark, PLAYERS, [{"player_id": 1}, {"player_id": 9}]),
        )

    for expected_applied in (1, 0):
        assert stepwise.replay_quarantine(store)["rows_applied"] == expected_applied
        assert collect_sorted_rows(
            store.read(GAME_LOGS), "team_id", "steals", "points"
        ) == [(7, 1, 2)]
        assert collect_sorted_rows(
            store.read(box_scores.REJECTED_GAME_LOGS), "seq", "reason"
        ) == [(3, "unknown_team")]


def test_create_tables_preserves_existing_tables(seeded):
    original_folders = seeded.snapshot().folders(GAME_LOGS)
    layouts = []
    for _ in range(2):
        with seeded.transaction() as tx:
            steps.create_tables(tx)
        layouts.append([seeded.snapshot().folders(table) for table in STORED_TABLES])
    assert layouts[0] == layouts[1] and original_folders in layouts[0]


def test_cascade_truncates_game_logs_but_not_derived_tables(spark, seeded, tiny_dir):
    with seeded.transaction() as tx:
        counts = steps.store_season_summary(tx, tx.read(GAME_LOGS))
        steps.load_lists(
            tx, *read_tables(spark, tiny_dir, RAW_TEAMS, RAW_PLAYERS), cascade=True
        )
    assert seeded.read(GAME_LOGS).isEmpty() and seeded.read(GAME_LOGS).dtypes == list(
        GAME_LOGS.types.items()
    )
    assert seeded.read(SEASON_SUMMARY).count() == counts[SEASON_SUMMARY.name] > 0
