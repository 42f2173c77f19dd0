"""Run the streaming jobs by replaying a feed recorded in a directory of Parquet tables.

The feed is landed in several deliveries. After each one the job resumes from its checkpoint, processes the
new files and stops, as it would under a scheduler. Each query returns the table that the job wrote.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hoopledger.analytics.reports import team_order
from hoopledger.ingest.box_scores import read_landed, nullify_nan_minutes
from hoopledger.plans.dashboard import TEAM_COMPARISON, build_player_overview
from hoopledger.plans.steps import create_seeded_store
from hoopledger.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    PLAYERS,
    RAW_GAME_LOGS,
    ROLLING_STATS,
    TEAMS,
    Table,
)
from hoopledger.sources.files import read_table, table_path
from hoopledger.sources.scratch import create_scratch_folder
from hoopledger.sources.store import Store
from hoopledger.streaming import alerts, change_feed, incremental, monitors
from hoopledger.streaming.feed import simulate_deliveries

NUM_DELIVERIES = 3


def stream_load_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box scores after upserting all landed games and corrections and backfilling team ids."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    _replay_feed(data_dir, RAW_GAME_LOGS, store, incremental.follow_box_scores)
    return nullify_nan_minutes(store.read(GAME_LOGS))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's summary and form, recomputing only the players affected by each batch."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    _replay_feed(data_dir, RAW_GAME_LOGS, store, incremental.incremental_refresh)
    return build_player_overview(store.snapshot().read)


def stream_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means from the feed alone, recomputing later games when a late or corrected game arrives."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS)
    _replay_feed(
        data_dir,
        RAW_GAME_LOGS,
        store,
        partial(incremental.follow_box_scores, views=[incremental.ROLLING_VIEW]),
    )
    return store.read(ROLLING_STATS)


def stream_team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained team comparison, with corrections replacing earlier points."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    _replay_feed(
        data_dir,
        RAW_GAME_LOGS,
        store,
        partial(incremental.follow_box_scores, views=[incremental.TEAM_VIEW]),
    )
    return store.read(TEAM_COMPARISON).orderBy(*team_order())


def stream_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed: the first row for each key and the corrections that change its values."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS)
    _replay_feed(data_dir, RAW_GAME_LOGS, store, change_feed.follow_changes)
    return store.read(change_feed.CHANGE_FEED)


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a daily load changes a player's status to hot, cold or normal."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS)
    with store.transaction() as tx:
        alerts.initialize_alerts(tx, read_table(spark, data_dir, GAME_LOGS))
    landing = create_scratch_folder(spark, "landing")
    run_date = expr("unix_date(date(fetched_at))")
    for _ in simulate_deliveries(
        _read_recorded_feed(spark, data_dir, RAW_GAME_LOGS),
        landing,
        run_date,
        NUM_DELIVERIES,
    ):
        alerts.follow_status_alerts(store, landing)
    alerts.close_pending_day(store)
    return store.read(alerts.STATUS_ALERTS)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: volume, rejected rows and arrival delay."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS)
    _replay_feed(data_dir, RAW_GAME_LOGS, store, monitors.follow_feed_hours)
    return store.read(monitors.FEED_HOURS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics API call metrics in sliding ten-minute windows, to detect throttling and outages."""
    store = create_seeded_store(spark, data_dir)
    _replay_feed(data_dir, API_RESPONSES, store, monitors.follow_fetch_health)
    return store.read(monitors.FETCH_HEALTH)


def _read_recorded_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    if feed is RAW_GAME_LOGS:
        return read_landed(spark, table_path(data_dir, feed))
    return read_table(spark, data_dir, feed)


def _replay_feed(
    data_dir: str, feed: Table, store: Store, job: Callable[[Store, str], None]
) -> None:
    landing = create_scratch_folder(store.spark, "landing")
    for _ in simulate_deliveries(
        _read_recorded_feed(store.spark, data_dir, feed),
        landing,
        col(feed.key[0]),
        NUM_DELIVERIES,
    ):
        job(store, landing)
