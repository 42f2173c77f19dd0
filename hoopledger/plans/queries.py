"""Entry points that run the batch jobs on a directory of Parquet tables.

Each function runs its job against a scratch store and returns the job's output, so a load can be previewed
without modifying the input directory or a real store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hoopledger.analytics import metrics, reports
from hoopledger.ingest import audits, box_scores
from hoopledger.ingest.answers import FETCHED_RESPONSES
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.sieve import apply_bloom_filter, bloom_filter_join
from hoopledger.plans import dashboard, quarantine, steps, stepwise
from hoopledger.plans.refresh import STEPS, Rebuild
from hoopledger.plans.steps import create_seeded_store
from hoopledger.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    OUTLIERS,
    PLAYERS,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    STORED_TABLES,
    TEAMS,
    Table,
)
from hoopledger.session import run_concurrently
from hoopledger.sources.files import (
    read_table,
    read_tables,
    create_report_df,
    table_path,
)
from hoopledger.sources.scratch import materialize
from hoopledger.sources.service import RecordedService
from hoopledger.sources.store import Store, create_scratch_store


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six tables from the raw dimensions and recorded API responses, and return the run's row counts."""
    run = _rebuild_from_service(spark, data_dir).run()
    count_names = [table.name for table in STORED_TABLES]
    count_names += ["rows_applied", "rows_backfilled", "players_failed", "hot", "cold"]
    return create_report_df(
        spark,
        ((name, run.counts[name]) for name in count_names),
        "item string, row_count bigint",
    )


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: rebuild from landed files, stop between the two metric tables, then resume."""
    rebuild = _rebuild_from_landed(spark, data_dir)
    stopped_run = rebuild.run(stop_after=ROLLING_STATS)
    rebuild.run(stopped_run.run_id)
    return dashboard.build_player_overview(rebuild.store.snapshot().read)


def daily_refresh_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only if no record violates a constraint, and return each step's status and invalid row count."""
    run = _rebuild_from_landed(spark, data_dir).run_strict()
    rows = (
        (step_no, step, run.status_of(step), run.bad_rows[step])
        for step_no, step in enumerate(STEPS, start=1)
    )
    return create_report_df(
        spark, rows, "step_no int, step string, status string, bad_rows bigint"
    )


def stepwise_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each daily step on a seeded store and return each player's fetch outcome, game counts and form."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    stepwise.compute_metrics(store)
    stepwise.detect_outliers(store)
    before_df = store.read(GAME_LOGS).selectExpr(
        "player_id", "1 AS rows_before", "0 AS rows_after"
    )

    stepwise.reload_dimensions(
        store, *read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS)
    )
    stepwise.load_game_logs(store, _build_recorded_service(spark, data_dir))
    stepwise.compute_metrics(store)
    stepwise.detect_outliers(store)

    snapshot = store.snapshot()
    logs_by_player = before_df.union(
        snapshot.read(GAME_LOGS).selectExpr("player_id", "0", "1")
    ).groupBy("player_id")
    return (
        logs_by_player.sum("rows_before", "rows_after")
        .toDF(*before_df.columns)
        .join(snapshot.read(FETCHED_RESPONSES), "player_id", "left")
        .selectExpr(
            "player_id",
            "coalesce(outcome, 'not_asked') AS outcome",
            "rows_before",
            "rows_after",
        )
        .join(
            dashboard.build_player_overview(snapshot.read).drop(
                "pts_std", "pts_consistency", "min_avg"
            ),
            "player_id",
        )
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily rebuild and return each stage's input count and rejection counts by reason."""
    rebuild = _rebuild_from_service(spark, data_dir)
    rebuild.run()
    return quarantine.summary(rebuild.store.snapshot())


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed rows against the source dimensions, insert missing players and teams, and replay quarantined rows.

    Returns each initially quarantined row with its old and new rejection reasons and the final stored game log.
    """
    store = create_seeded_store(spark, data_dir, GAME_LOGS)
    key_cols = list(GAME_LOGS.key)
    stepwise.reload_dimensions(
        store, *read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS)
    )
    with store.transaction() as tx:
        steps.upsert_landed(tx, _read_landed_rows(spark, data_dir))
    rejected_df = store.read(box_scores.REJECTED_GAME_LOGS).selectExpr(
        "seq", *key_cols, "reason AS old_reason"
    )

    with store.transaction() as tx:
        for table in (TEAMS, PLAYERS):
            steps.insert_missing_dimension_rows(
                tx, table, read_table(spark, data_dir, table)
            )
    stepwise.replay_quarantine(store)

    still_rejected_df = store.read(box_scores.REJECTED_GAME_LOGS).selectExpr(
        "seq", "reason AS new_reason"
    )
    logs_df = box_scores.nullify_nan_minutes(
        apply_bloom_filter(
            store.read(GAME_LOGS), rejected_df.select(key_cols), rejected_df.count()
        )
    )
    joined_df = lookup_join(
        rejected_df.join(still_rejected_df, "seq", "left"),
        logs_df,
        key_cols,
        "left",
        spread_by=["seq"],
        skewed_like=rejected_df,
    )
    return joined_df.select(
        *rejected_df.columns, "new_reason", *logs_df.drop(*key_cols).columns
    )


def reconcile_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between game logs loaded incrementally from landed files and full-season API responses."""
    incremental_store, api_store = (
        create_seeded_store(spark, data_dir, TEAMS, PLAYERS, *extra_tables)
        for extra_tables in ([GAME_LOGS], [])
    )
    run_concurrently(
        spark,
        lambda: stepwise.load_landed(
            incremental_store, _read_landed_rows(spark, data_dir)
        ),
        lambda: stepwise.load_game_logs(
            api_store, _build_recorded_service(spark, data_dir)
        ),
    )
    return audits.reconciliation(
        incremental_store.read(GAME_LOGS), api_store.read(GAME_LOGS)
    )


def stored_player_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed player's stored trend, selected by name if it resolves to that player and otherwise by id."""
    store = create_seeded_store(spark, data_dir, PLAYERS)
    with store.transaction() as tx:
        steps.store_rolling_stats(tx, read_table(spark, data_dir, GAME_LOGS))
    rolling_df = store.read(ROLLING_STATS)
    players_df = store.read(PLAYERS)
    resolved_df = materialize(reports.resolve_players(rolling_df, players_df))
    unresolved_df = materialize(
        reports.player_list(rolling_df, players_df).join(
            resolved_df, "player_id", "left_anti"
        )
    )
    return dashboard.read_player_trends(
        store, unresolved_df.select("player_id"), resolved_df.select("full_name")
    )


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a seeded store's missing tables, running twice to exercise idempotency, and return all stored columns."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    for _ in range(2):
        with store.transaction() as tx:
            steps.create_tables(tx)
    return steps.describe_tables(store.snapshot())


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the teams table with the current source data and return it."""
    return _load_dimension(TEAMS, read_table(spark, data_dir, RAW_TEAMS))


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the players table with the current source data and return it."""
    return _load_dimension(PLAYERS, read_table(spark, data_dir, RAW_PLAYERS))


def reload_reference_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a seeded store's dimensions with and without truncating game logs, and return row and orphan counts."""

    def reload_and_count(cascade: bool) -> list[tuple]:
        store = create_scratch_store(spark)
        with store.transaction() as tx:
            counts_before = steps.import_tables(tx, data_dir, cluster=False)
        with store.transaction() as tx:
            steps.load_lists(
                tx, *read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS), cascade
            )
        snapshot = store.snapshot()
        orphan_counts = {GAME_LOGS.name: steps.count_orphaned_logs(snapshot)}
        return [
            (
                cascade,
                table.name,
                counts_before[table.name],
                snapshot.read(table).count(),
                orphan_counts.get(table.name, 0),
            )
            for table in (TEAMS, PLAYERS, GAME_LOGS)
        ]

    cascade_rows, no_cascade_rows = run_concurrently(
        spark, partial(reload_and_count, True), partial(reload_and_count, False)
    )
    schema = "cascaded boolean, table_name string, rows_before bigint, rows_after bigint, orphaned bigint"
    return create_report_df(spark, cascade_rows + no_cascade_rows, schema)


def fetch_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every active player's season from the recorded API responses and return each player's outcome."""
    return (
        _store_with_answers(spark, data_dir)
        .read(FETCHED_RESPONSES)
        .drop("headers", "entries", "body")
    )


def parse_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted JSON responses into typed game log rows, quarantining malformed data."""
    with _store_with_answers(spark, data_dir).transaction() as tx:
        entries_df = steps.parse_responses(tx)
        steps.quarantine_entries(tx, entries_df)
    return box_scores.accepted_rows(entries_df).drop("entry")


def load_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every active player's season into the game logs, backfill team ids and return the table."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    stepwise.load_game_logs(store, _build_recorded_service(spark, data_dir))
    return box_scores.nullify_nan_minutes(store.read(GAME_LOGS))


def normalize_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map landed rows to the game log schema, quarantining those with an invalid date."""
    normalized_df = box_scores.normalize(_read_landed_rows(spark, data_dir))
    with create_scratch_store(spark).transaction() as tx:
        steps.quarantine_landed(tx, normalized_df)
    return box_scores.accepted_rows(normalized_df).drop("fetched_at")


def rejected_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed rows that fail validation and return their keys and rejection reasons."""
    normalized_df = box_scores.normalize(_read_landed_rows(spark, data_dir))
    store = create_scratch_store(spark)
    with store.transaction() as tx:
        steps.quarantine_landed(
            tx,
            box_scores.validate_rows(
                normalized_df, *read_tables(spark, data_dir, PLAYERS, TEAMS)
            ),
        )
    return store.read(box_scores.REJECTED_GAME_LOGS).select(
        "seq", "player_id", "game_id", "reason"
    )


def upsert_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed games and corrections into the game logs and return the table with each row's outcome."""
    store = create_seeded_store(spark, data_dir, TEAMS, PLAYERS, GAME_LOGS)
    raw_df = _read_landed_rows(spark, data_dir)
    with store.transaction() as tx:
        outcomes_df = steps.upsert_landed(tx, raw_df)
    merged_df = box_scores.nullify_nan_minutes(store.read(GAME_LOGS))
    return bloom_filter_join(
        merged_df, outcomes_df, GAME_LOGS.key, "left", outcomes_df.count()
    ).fillna({"outcome": "untouched"})


def backfill_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing team ids from the matchup and return each game log's team id with a ``backfilled`` flag."""
    store = create_seeded_store(spark, data_dir, TEAMS, GAME_LOGS)
    key_cols = list(GAME_LOGS.key)
    missing_team_df = (
        store.read(GAME_LOGS)
        .filter("team_id IS NULL")
        .select(*key_cols, lit(True).alias("lacked_id"))
    )
    with store.transaction() as tx:
        steps.backfill_team_ids(tx)
    joined_df = store.read(GAME_LOGS).join(missing_team_df, key_cols, "left")
    return joined_df.selectExpr(
        *key_cols,
        "team_id",
        "matchup",
        "lacked_id IS NOT NULL AND team_id IS NOT NULL AS backfilled"
    )


def compute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rolling stats and season summary, and return each player's summary with their latest rolling means."""
    store = create_scratch_store(spark)
    with store.transaction() as tx:
        steps.compute_metrics(tx, read_table(spark, data_dir, GAME_LOGS))
    rolling_df = store.read(ROLLING_STATS)
    counts_df = rolling_df.groupBy("player_id").agg(count("*").alias("rolling_rows"))
    latest_df = metrics.last_games(rolling_df, 1).select(
        "player_id", *(c for c in rolling_df.columns if "_roll" in c)
    )
    return (
        store.read(SEASON_SUMMARY)
        .join(counts_df, "player_id")
        .join(latest_df, "player_id")
    )


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each eligible player as hot, cold or normal, then write and return the outliers table."""
    store = create_scratch_store(spark)
    with store.transaction() as tx:
        steps.store_outliers(
            tx, metrics.classify_form_from_games(read_table(spark, data_dir, GAME_LOGS))
        )
    return store.read(OUTLIERS)


def publish_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dashboard reports and return each report's row count and first entry."""
    tables = {
        table.name: read_table(spark, data_dir, table)
        for table in (TEAMS, PLAYERS, GAME_LOGS)
    }
    logs_df = tables[GAME_LOGS.name]
    tables[SEASON_SUMMARY.name] = summary_df = materialize(
        metrics.season_summary(logs_df)
    )
    tables[OUTLIERS.name] = metrics.classify_form(
        summary_df, metrics.recent_form(logs_df)
    )
    report_store = create_scratch_store(spark)
    dashboard.publish_reports(lambda table: tables[table.name], report_store)
    return dashboard.build_report_index(report_store.snapshot())


def _read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.read_landed(spark, table_path(data_dir, RAW_GAME_LOGS))


def _build_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, data_dir, API_RESPONSES))


def _rebuild_from_service(spark: SparkSession, data_dir: str) -> Rebuild:
    raw_dimensions = read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS)
    return Rebuild.from_service(
        create_scratch_store(spark),
        *raw_dimensions,
        _build_recorded_service(spark, data_dir)
    )


def _rebuild_from_landed(spark: SparkSession, data_dir: str) -> Rebuild:
    raw_dimensions = read_tables(spark, data_dir, RAW_TEAMS, RAW_PLAYERS)
    return Rebuild.from_landed(
        create_scratch_store(spark), *raw_dimensions, _read_landed_rows(spark, data_dir)
    )


def _load_dimension(table: Table, raw_df: DataFrame) -> DataFrame:
    store = create_scratch_store(raw_df.sparkSession)
    with store.transaction() as tx:
        steps.load_dimension(tx, table, raw_df)
    return store.read(table)


def _store_with_answers(spark: SparkSession, data_dir: str) -> Store:
    players_df, responses_df = read_tables(spark, data_dir, PLAYERS, API_RESPONSES)
    store = create_scratch_store(spark)
    with store.transaction() as tx:
        steps.fetch_responses(tx, players_df, RecordedService(responses_df))
    return store
