"""The steps of the daily job.

Each step reads and writes through a transaction and returns its row counts by name. The caller decides how
many steps are committed together.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from hoopledger.analytics import metrics
from hoopledger.functions.columns import aliased
from hoopledger.ingest import answers, box_scores, lists
from hoopledger.ingest.answers import (
    FETCHED_RESPONSES,
    REJECTED_RESPONSES,
    REJECTED_ENTRIES,
)
from hoopledger.ingest.box_scores import REJECTED_GAME_LOGS
from hoopledger.operators.constraints import flag_orphans
from hoopledger.operators.lookup import MAX_LISTED_VALUES, build_pushdown_filter
from hoopledger.operators.merge import merge_changes, find_changed_keys
from hoopledger.operators.sieve import (
    can_broadcast_keys,
    can_broadcast_bloom_filter,
    split_by_bloom_filter,
    apply_bloom_filter,
)
from hoopledger.operators.skew import get_broadcast_threshold, fits_broadcast
from hoopledger.schemas import (
    UPDATABLE_COLUMNS,
    GAME_LOGS,
    OUTLIERS,
    PLAYERS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    STORED_TABLES,
    TEAMS,
    Table,
)
from hoopledger.session import run_concurrently
from hoopledger.sources.files import read_table, create_report_df
from hoopledger.sources.scratch import materialize, materialize_with_metrics
from hoopledger.sources.service import (
    DEFAULT_POLICY,
    DEFAULT_SEASON,
    FetchPolicy,
    Service,
)
from hoopledger.sources.store import (
    Snapshot,
    Store,
    Transaction,
    cluster_by_range,
    create_scratch_store,
)

log = logging.getLogger(__name__)

Counts = dict[str, int]

# Tracks the ``seq`` range applied to each game log, so that late-arriving rows are still merged in ``seq`` order.
APPLIED_SEQS = Table(
    "applied_seqs",
    {**GAME_LOGS.pick(*GAME_LOGS.key), "first_turn": "bigint", "last_turn": "bigint"},
    clustered_by=GAME_LOGS.clustered_by,
)

_LANDED_ORDER = ("seq",)
_ENTRY_ORDER = ("request_id", "row_no")


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch of validated box scores that can be re-read cheaply, without being parsed again.

    ``players`` is a predicate for pruning stored tables. It matches every player in the batch, and possibly others.
    """

    rows: DataFrame
    order: Sequence[str]
    counts: Counts
    players: Column

    @property
    def has_seq(self) -> bool:
        return self.order == _LANDED_ORDER

    def nearby(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to the batch's accepted keys without a shuffle. The result may include false positives."""
        keys = box_scores.accepted_rows(self.rows).select(*GAME_LOGS.key)
        return apply_bloom_filter(
            df.filter(self.players), keys, self.counts["rows_applied"]
        )


@dataclass(frozen=True)
class MergePlan:
    """A batch's materialized ``merge_changes`` output, with counts of updated rows and backfilled team ids."""

    batch: ValidatedBatch
    rows: DataFrame
    revised: int
    backfilled: int


def create_tables(tx: Transaction) -> None:
    """Create an empty table for each of the six stored tables that does not exist yet."""
    run_concurrently(tx.spark, *(partial(tx.create, table) for table in STORED_TABLES))


def describe_tables(
    snapshot: Snapshot, tables: Sequence[Table] = STORED_TABLES
) -> DataFrame:
    """Return one row per table and column, with the data type in the stored files and the table's row count."""

    def describe_table(table: Table) -> list[tuple]:
        dtypes = snapshot.spark.read.parquet(
            snapshot.store.path(snapshot.folders(table)[0])
        ).dtypes
        row_count = snapshot.read(table).count()
        return [
            (table.name, name, ordinal, dtype, row_count)
            for ordinal, (name, dtype) in enumerate(dtypes, start=1)
        ]

    descriptions = run_concurrently(
        snapshot.spark, *(partial(describe_table, table) for table in tables)
    )
    ddl = "table_name string, column_name string, ordinal int, data_type string, row_count bigint"
    return create_report_df(snapshot.spark, chain.from_iterable(descriptions), ddl)


def import_tables(
    tx: Transaction,
    data_dir: str,
    tables: Sequence[Table] = (TEAMS, PLAYERS, GAME_LOGS),
    cluster: bool = True,
) -> Counts:
    """Copy tables unchanged from a data folder into the store.

    Every file is sorted by player. ``cluster`` also range-partitions the files by player, at the cost of one shuffle.
    """

    def copy_table(table: Table) -> Counts:
        df = read_table(tx.spark, data_dir, table)
        return _replace_table(tx, table, cluster_by_range(df, table) if cluster else df)

    if GAME_LOGS in tables:
        tx.drop(APPLIED_SEQS)
    return _run_parallel_writes(tx, *(partial(copy_table, table) for table in tables))


def create_seeded_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store seeded from a data folder. It serves too few loads to justify clustering."""
    store = create_scratch_store(spark)
    with store.transaction() as tx:
        import_tables(tx, data_dir, tables, cluster=False)
    return store


def load_dimension(tx: Transaction, table: Table, raw: DataFrame) -> Counts:
    """Overwrite ``TEAMS`` or ``PLAYERS`` with the valid source records, and its quarantine with the rejected ones."""
    return _run_parallel_writes(
        tx,
        lambda: _replace_table(tx, table, lists.accepted_records(raw, table)),
        lambda: _replace_table(
            tx, lists.REJECTED_RECORDS[table.name], lists.rejected_records(raw, table)
        ),
    )


def load_lists(
    tx: Transaction, raw_teams: DataFrame, raw_players: DataFrame, cascade: bool = False
) -> Counts:
    """Overwrite both dimension tables. With ``cascade``, also truncate ``game_logs``, which references them."""
    if cascade:
        tx.truncate(GAME_LOGS)
        tx.drop(APPLIED_SEQS)
    return _run_parallel_writes(
        tx,
        lambda: load_dimension(tx, TEAMS, raw_teams),
        lambda: load_dimension(tx, PLAYERS, raw_players),
    )


def insert_missing_dimension_rows(
    tx: Transaction, table: Table, rows: DataFrame
) -> Counts:
    """Append the ``rows`` whose keys are missing from the stored ``TEAMS`` or ``PLAYERS`` table."""
    return {
        table.name: tx.append(
            table, rows.join(tx.read(table), list(table.key), "left_anti")
        )["rows"]
    }


def count_orphaned_logs(snapshot: Snapshot) -> int:
    """Count the stored box scores that reference a player or team missing from the dimension tables."""
    foreign_keys = ["player_id", "team_id"]
    key_counts = materialize(snapshot.read(GAME_LOGS).groupBy(*foreign_keys).count())
    key_counts = flag_orphans(
        key_counts, snapshot.read(PLAYERS), "player_id", "no_player", foreign_keys
    )
    key_counts = flag_orphans(
        key_counts, snapshot.read(TEAMS), "team_id", "no_team", foreign_keys
    )
    return key_counts.filter("no_player OR no_team").agg(F.sum("count")).first()[0] or 0


def fetch_responses(
    tx: Transaction,
    players: DataFrame,
    service: Service,
    season: str = DEFAULT_SEASON,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> Counts:
    """Call the service for every active player and store the responses, so later steps need not call it again."""
    previous_fetch = (
        tx.version(FETCHED_RESPONSES)[:16] if tx.has(FETCHED_RESPONSES) else "none"
    )
    journal_dir = tx.store.path(f"calls/{season}-after-{previous_fetch}")
    active_ids = lists.active_player_ids(players)
    responses = answers.accepted_in_place(
        active_ids, service.call(active_ids, season, policy, journal_dir), policy
    )
    stats = tx.replace(
        FETCHED_RESPONSES, responses, failed=count_if(col("outcome") == "failed")
    )
    return {"players_failed": stats["failed"]}


def parse_responses(tx: Transaction) -> DataFrame:
    """Quarantine fetched responses that are missing a header, and return all parsed entries from the rest."""
    entries, _ = run_concurrently(
        tx.spark,
        lambda: materialize(_parse_fetched_entries(tx)),
        lambda: quarantine_responses(tx),
    )
    return entries


def quarantine_responses(tx: Transaction) -> None:
    """Overwrite the response quarantine with the fetched responses that are missing a header."""
    tx.replace(
        REJECTED_RESPONSES, answers.incomplete_responses(tx.read(FETCHED_RESPONSES))
    )


def quarantine_entries(tx: Transaction, entries: DataFrame) -> None:
    """Overwrite the entry quarantine with the entries that have a rejection ``reason``."""
    entry_json = coalesce("entry", to_json(struct(*GAME_LOGS.columns)))
    tx.replace(
        REJECTED_ENTRIES,
        entries.filter("reason IS NOT NULL").withColumn("entry", entry_json),
    )


def quarantine_landed(tx: Transaction, validated: DataFrame) -> None:
    """Upsert rejected landed rows into the quarantine by ``seq``, so that reloading a row does not duplicate it."""
    tx.upsert(
        REJECTED_GAME_LOGS, box_scores.rejected_rows(validated).dropDuplicates(["seq"])
    )


def validate_landed(snapshot: Snapshot, raw: DataFrame) -> DataFrame:
    """Normalize landed rows and validate them against the stored dimension tables."""
    return box_scores.validate_rows(
        box_scores.normalize(raw), snapshot.read(PLAYERS), snapshot.read(TEAMS)
    )


def build_landed_batch(snapshot: Snapshot, raw: DataFrame) -> ValidatedBatch:
    """Materialize the result of ``validate_landed`` as a batch. Only rejected rows retain their raw values."""
    validated = validate_landed(snapshot, raw).withColumn(
        "landed", when(isnotnull("reason"), col("landed"))
    )
    return _build_batch(validated, _LANDED_ORDER)


def plan_merge(
    snapshot: Snapshot, batch: ValidatedBatch, fill_team_ids: bool = True
) -> MergePlan:
    """Compute the changes a batch makes to ``game_logs``, reading only nine of the table's twenty columns."""
    changes = _compute_changes(snapshot, batch, fill_team_ids)
    changes, stats = materialize_with_metrics(
        changes,
        revised=expr("count_if(changed AND NOT inserted)"),
        backfilled=count_if("backfilled"),
    )
    return MergePlan(batch, changes, stats["revised"], stats["backfilled"])


def apply_merge(
    tx: Transaction, plan: MergePlan, backfill_stored: bool = False
) -> Counts:
    """Apply a merge plan to ``game_logs``. ``backfill_stored`` backfills existing rows' team ids in the same write."""
    key = list(GAME_LOGS.key)
    changed = plan.rows.filter("changed")
    non_updatable_columns = (
        name for name in GAME_LOGS.columns if name not in (*key, *UPDATABLE_COLUMNS)
    )
    updates = changed.filter("NOT inserted").select(
        *key,
        struct(*UPDATABLE_COLUMNS).alias("correction"),
        when(col("restated"), struct(*non_updatable_columns)).alias("origin"),
    )
    pruning_filter = plan.batch.players
    backfill_count = 0
    if backfill_stored and not tx.is_empty(GAME_LOGS):
        backfilled = box_scores.backfilled_rows(tx.read(GAME_LOGS), tx.read(TEAMS))
        backfilled, stats = materialize_with_metrics(
            backfilled.select(*key, struct("team_id").alias("backfill"))
        )
        updates = backfilled.join(updates, key, "full")
        pruning_filter = lit(True)
        backfill_count = stats["rows"]

    writes = [
        partial(
            tx.merge,
            GAME_LOGS,
            changed.filter("inserted"),
            updates,
            plan.revised + backfill_count,
            pruning_filter,
        )
    ]
    if plan.batch.has_seq:
        writes.append(partial(tx.append, APPLIED_SEQS, plan.rows))
    run_concurrently(tx.spark, *writes)
    return plan.batch.counts | {"rows_backfilled": plan.backfilled + backfill_count}


def load_landed(tx: Transaction, raw: DataFrame) -> Counts:
    """Merge landed rows into ``game_logs``, backfill missing team ids, and quarantine invalid rows."""
    batch = build_landed_batch(tx, raw)
    return _load_batch(tx, batch, lambda: quarantine_landed(tx, batch.rows))


def upsert_landed(tx: Transaction, raw: DataFrame) -> DataFrame:
    """Like ``load_landed``, but skip the team id backfill and return each key's ``outcome``, inserted or matched."""
    batch = build_landed_batch(tx, raw)
    plan, _ = run_concurrently(
        tx.spark,
        lambda: plan_merge(tx, batch, fill_team_ids=False),
        lambda: quarantine_landed(tx, batch.rows),
    )
    apply_merge(tx, plan)
    return plan.rows.selectExpr(
        *GAME_LOGS.key, "if(inserted, 'inserted', 'matched') AS outcome"
    )


def replay_quarantine(tx: Transaction) -> Counts:
    """Revalidate quarantined landed rows against the current dimensions and merge the valid ones in ``seq`` order."""
    batch = build_landed_batch(tx, tx.read_or_empty(REJECTED_GAME_LOGS).drop("reason"))
    return _load_batch(
        tx,
        batch,
        lambda: tx.replace(REJECTED_GAME_LOGS, box_scores.rejected_rows(batch.rows)),
    )


def load_answers(tx: Transaction) -> Counts:
    """Merge the responses stored by ``fetch_responses`` into ``game_logs``, and backfill all missing team ids."""
    batch = _build_entry_batch(tx)
    counts = _load_batch(
        tx,
        batch,
        lambda: quarantine_responses(tx),
        lambda: quarantine_entries(tx, batch.rows),
    )
    log.info("Loaded the fetched answers: %s", counts)
    return counts


def backfill_team_ids(tx: Transaction) -> Counts:
    """Backfill missing team ids in the stored box scores. Rows that already have one are never shuffled.

    A small backfill is written as a patch. A large patch would slow every later read, so the table is rewritten instead.
    """
    logs, teams = tx.read(GAME_LOGS), tx.read(TEAMS)
    candidates, stats = materialize_with_metrics(
        box_scores.fill_team_ids(logs.filter("team_id IS NULL"), teams),
        filled=count_if("backfilled"),
    )
    if can_broadcast_keys(tx.spark, stats["filled"]):
        tx.upsert(GAME_LOGS, candidates.filter("backfilled"))
    else:
        tx.replace(
            GAME_LOGS,
            logs.filter("team_id IS NOT NULL").unionByName(
                candidates.drop("backfilled")
            ),
        )
    return {"rows_backfilled": stats["filled"]}


def store_rolling_stats(tx: Transaction, logs: DataFrame | None = None) -> Counts:
    """Recompute and overwrite the rolling means from ``logs``, which defaults to the stored box scores."""
    logs, row_count = (
        (tx.read(GAME_LOGS), tx.rows_written(GAME_LOGS))
        if logs is None
        else (logs, None)
    )
    return _replace_table(
        tx, ROLLING_STATS, metrics.rolling_stats(logs, rows=row_count)
    )


def store_season_summary(tx: Transaction, logs: DataFrame | None = None) -> Counts:
    """Recompute and overwrite the season summary from ``logs``, which defaults to the stored box scores."""
    return _replace_table(
        tx,
        SEASON_SUMMARY,
        metrics.season_summary(tx.read(GAME_LOGS) if logs is None else logs),
    )


def compute_metrics(tx: Transaction, logs: DataFrame | None = None) -> Counts:
    """Recompute and overwrite both the rolling means and the season summary."""
    return _run_parallel_writes(
        tx,
        lambda: store_rolling_stats(tx, logs),
        lambda: store_season_summary(tx, logs),
    )


def store_outliers(tx: Transaction, classified: DataFrame) -> Counts:
    """Create or overwrite the outliers table, and return the total, hot and cold player counts."""
    stats = tx.replace(OUTLIERS, classified, **metrics.status_counters())
    return {OUTLIERS.name: stats["rows"], "hot": stats["hot"], "cold": stats["cold"]}


def detect_outliers(tx: Transaction) -> Counts:
    """Derive the outliers table from the stored season summary and rolling means."""
    return store_outliers(
        tx,
        metrics.classify_form(
            tx.read(SEASON_SUMMARY), metrics.last_games(tx.read(ROLLING_STATS), 1)
        ),
    )


def _parse_fetched_entries(snapshot: Snapshot) -> DataFrame:
    return answers.parse_entries(
        snapshot.read(FETCHED_RESPONSES).filter("outcome = 'fetched'")
    )


def _build_entry_batch(snapshot: Snapshot) -> ValidatedBatch:
    dimensions = snapshot.read(PLAYERS), snapshot.read(TEAMS)
    if all(map(fits_broadcast, dimensions)):
        return _build_batch(
            box_scores.validate_rows(
                _parse_fetched_entries(snapshot), *dimensions, _ENTRY_ORDER
            ),
            _ENTRY_ORDER,
        )
    # With large dimensions, validation scans the ids first, so materialize the entries to avoid parsing them twice.
    # It then only looks up the unknown ids, which is not worth materializing again unless broadcasts are disabled.
    validated = box_scores.validate_rows(
        materialize(_parse_fetched_entries(snapshot)), *dimensions, _ENTRY_ORDER
    )
    return _build_batch(
        validated, _ENTRY_ORDER, write_down=get_broadcast_threshold(snapshot.spark) <= 0
    )


def _compute_changes(
    snapshot: Snapshot, batch: ValidatedBatch, fill_team_ids: bool
) -> DataFrame:
    stored = box_scores.nullify_nan_minutes(
        batch.nearby(snapshot.read_or_empty(GAME_LOGS))
    )
    applied_seqs = (
        batch.nearby(snapshot.read_or_empty(APPLIED_SEQS)) if batch.has_seq else None
    )
    accepted = box_scores.accepted_rows(batch.rows)
    changes = merge_changes(
        stored,
        accepted,
        GAME_LOGS.key,
        UPDATABLE_COLUMNS,
        batch.order,
        ("team_id", "game_date"),
        applied_seqs,
    )
    if fill_team_ids:
        return box_scores.fill_team_ids(changes, snapshot.read(TEAMS), sampled=accepted)
    return changes.withColumn("backfilled", lit(False))


def _drop_unchanged_games(snapshot: Snapshot, batch: ValidatedBatch) -> ValidatedBatch:
    """Drop unchanged games from a full-season fetch, comparing seven columns to avoid shuffling all twenty.

    Landed rows are never dropped, because even a duplicate must record its ``seq``.
    """
    if batch.has_seq or not can_broadcast_bloom_filter(snapshot.spark, 0):
        return batch
    fetched_count = batch.counts["rows_applied"]
    stored_count = snapshot.rows_written(GAME_LOGS)
    if (
        can_broadcast_keys(snapshot.spark, fetched_count)
        or fetched_count > 2 * stored_count
    ):
        return batch
    stored = box_scores.nullify_nan_minutes(snapshot.read(GAME_LOGS))
    stored = batch.nearby(stored) if 2 * fetched_count < stored_count else stored
    changed_keys = find_changed_keys(
        stored,
        box_scores.accepted_rows(batch.rows),
        GAME_LOGS.clustered_by,
        UPDATABLE_COLUMNS,
    )
    changed_keys, stats = materialize_with_metrics(changed_keys)
    return _build_batch(
        apply_bloom_filter(batch.rows, changed_keys, stats["rows"]), batch.order
    )


def _build_initial_load(snapshot: Snapshot, batch: ValidatedBatch) -> DataFrame:
    """Build the rows to load into an empty ``game_logs``. Only potential duplicates are shuffled with all columns."""
    key = GAME_LOGS.key
    accepted = box_scores.accepted_rows(batch.rows)
    duplicate_keys, stats = materialize_with_metrics(
        accepted.groupBy(*key).count().filter("count > 1").select(*key)
    )
    potential_duplicates, unique_rows = split_by_bloom_filter(
        accepted, duplicate_keys, stats["rows"]
    )
    merged = merge_changes(
        snapshot.read_or_empty(GAME_LOGS),
        potential_duplicates,
        key,
        UPDATABLE_COLUMNS,
        batch.order,
    )
    logs = merged.select(*GAME_LOGS.columns).union(
        unique_rows.select(*GAME_LOGS.columns)
    )
    return box_scores.fill_team_ids(logs, snapshot.read(TEAMS), sampled=accepted)


def _load_batch(
    tx: Transaction, batch: ValidatedBatch, *extra_writes: Callable[[], object]
) -> Counts:
    """Merge a batch and backfill all missing team ids, running ``extra_writes`` to other tables concurrently."""

    def write_game_logs() -> Counts:
        if batch.has_seq or not tx.is_empty(GAME_LOGS):
            return (
                apply_merge(
                    tx,
                    plan_merge(tx, _drop_unchanged_games(tx, batch)),
                    backfill_stored=True,
                )
                | batch.counts
            )
        # Every row is an insert and only one table needs the result, so skip materializing a merge plan.
        stats = tx.replace(
            GAME_LOGS, _build_initial_load(tx, batch), backfilled=count_if("backfilled")
        )
        return batch.counts | {"rows_backfilled": stats["backfilled"]}

    return run_concurrently(tx.spark, write_game_logs, *extra_writes)[0]


def _build_batch(
    validated: DataFrame, order: Sequence[str], write_down: bool = True
) -> ValidatedBatch:
    aggregates = {
        "rejected": count("reason"),
        "players": approx_count_distinct("player_id", 0.2),
    }
    if write_down:
        rows, stats = materialize_with_metrics(validated, **aggregates)
    else:
        rows = validated
        stats = validated.agg(count("*").alias("rows"), *aliased(aggregates)).first()
    counts = {
        "rows_applied": stats["rows"] - stats["rejected"],
        "rows_rejected": stats["rejected"],
    }
    return ValidatedBatch(
        rows,
        order,
        counts,
        (
            build_pushdown_filter(rows, "player_id")
            if stats["players"] < MAX_LISTED_VALUES
            else lit(True)
        ),
    )


def _replace_table(tx: Transaction, table: Table, df: DataFrame) -> Counts:
    return {table.name: tx.replace(table, df)["rows"]}


def _run_parallel_writes(tx: Transaction, *writes: Callable[[], Counts]) -> Counts:
    """Run writes to different tables concurrently and combine their row counts."""
    return {
        name: n
        for counts in run_concurrently(tx.spark, *writes)
        for name, n in counts.items()
    }
