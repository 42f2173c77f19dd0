"""Run the audits on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopledger.ingest import answers, audits, box_scores, lists
from hoopledger.operators.lookup import prefilter_by_keys
from hoopledger.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    PLAYERS,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
    TEAMS,
)
from hoopledger.sources.files import read_table, read_tables
from hoopledger.sources.service import DEFAULT_POLICY, DEFAULT_SEASON, RecordedService


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active player ids in the current source list, which the next fetch will request."""
    return lists.active_player_ids(
        lists.accepted_records(read_table(spark, data_dir, RAW_PLAYERS), PLAYERS)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the raw tables, and players with multiple stored games on one date."""
    return audits.key_violations(
        *read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS, RAW_GAME_LOGS, GAME_LOGS)
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming strings that exceed the target column's maximum length."""
    return audits.length_violations(
        *read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS, RAW_GAME_LOGS)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids in stored and landed box scores that are missing from the current source lists."""
    return audits.orphan_rows(
        *read_tables(spark, data_dir, GAME_LOGS, RAW_GAME_LOGS, RAW_PLAYERS, RAW_TEAMS)
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored statistics that the source has since corrected, and which corrections a merge ignores."""
    logs, raw, players, teams = read_tables(
        spark, data_dir, GAME_LOGS, RAW_GAME_LOGS, PLAYERS, TEAMS
    )
    validated = box_scores.validate_rows(box_scores.normalize(raw), players, teams)
    return audits.correction_audit(
        prefilter_by_keys(logs, raw.select(*GAME_LOGS.key)),
        box_scores.accepted_rows(validated),
    )


def player_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's current player list with the stored one."""
    stored, raw = read_tables(spark, data_dir, PLAYERS, RAW_PLAYERS)
    return lists.player_list_changes(stored, lists.accepted_records(raw, PLAYERS))


def rebuild_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players whose stored history a full rebuild would drop."""
    logs, raw_players, calls = read_tables(
        spark, data_dir, GAME_LOGS, RAW_PLAYERS, API_RESPONSES
    )
    players = lists.accepted_records(raw_players, PLAYERS)
    active_ids = lists.active_player_ids(players)
    responses = answers.accepted_answers(
        active_ids,
        RecordedService(calls).call(active_ids, DEFAULT_SEASON, DEFAULT_POLICY),
    )
    return audits.rebuild_loss_audit(logs, players, responses)


def team_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matchup codes for which the team id backfill fails, is ambiguous or conflicts with the source's ids."""
    return audits.team_code_audit(*read_tables(spark, data_dir, GAME_LOGS, TEAMS))


def box_score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored box scores with impossible or inconsistent counts."""
    return audits.box_score_checks(read_table(spark, data_dir, GAME_LOGS))
