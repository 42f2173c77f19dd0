"""The daily rebuild of all six tables.

A run stages its tables in a draft of the store, checkpoints each one on completion, and publishes them in a
single commit at the end. Until then, readers see the previous day's data. When restarted with the same
``run_id``, a failed or stopped run skips its completed tasks.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.ingest import lists
from hoopledger.ingest.answers import FETCHED_RESPONSES
from hoopledger.operators.constraints import find_key_violations
from hoopledger.operators.lookup import lookup_join
from hoopledger.plans import steps
from hoopledger.plans.steps import Counts
from hoopledger.schemas import (
    GAME_LOGS,
    OUTLIERS,
    PLAYERS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    TEAMS,
    Table,
)
from hoopledger.session import run_concurrently
from hoopledger.sources.files import Folder, create_report_df
from hoopledger.sources.scratch import materialize
from hoopledger.sources.service import (
    DEFAULT_POLICY,
    DEFAULT_SEASON,
    FetchPolicy,
    Service,
)
from hoopledger.sources.store import Store, Transaction

log = logging.getLogger(__name__)

LOAD_LISTS, LOAD_GAMES, COMPUTE_METRICS, DETECT_OUTLIERS = STEPS = (
    "load_reference",
    "load_game_logs",
    "compute_metrics",
    "detect_outliers",
)

_RUN_SCHEMA = (
    "run_id string, started_at timestamp, outcome string, elapsed_seconds double, failed_step string, error string, "
    "counts map<string,bigint>, bad_rows map<string,bigint>"
)


class StepFailed(RuntimeError):
    """A step of the rebuild failed; nothing was published."""

    def __init__(self, step: str, cause: object):
        super().__init__(f"Step {step} failed: {cause}")
        self.step = step


@dataclass
class RunRecord:
    """Metadata for one run attempt. ``outcome`` is ``succeeded``, ``failed`` or ``stopped``."""

    run_id: str
    started_at: str
    outcome: str = "stopped"
    elapsed_seconds: float = 0.0
    failed_step: str | None = None
    error: str | None = None
    counts: Counts = field(default_factory=dict)
    bad_rows: Counts = field(default_factory=dict)

    def fail(self, step: str | None, error: str) -> None:
        self.outcome, self.failed_step, self.error = "failed", step, error

    def status_of(self, step: str) -> str:
        """Return a step's status in a finished run: ``ok``, ``failed``, or ``skipped`` if an earlier step failed."""
        if step == self.failed_step:
            return "failed"
        return "skipped" if self.failed_step in STEPS[: STEPS.index(step)] else "ok"


@dataclass(frozen=True)
class Task:
    """A unit of work within a step that ends by writing ``table``. Its checkpoint key is ``mark``."""

    step: str
    table: Table
    work: Callable[[Transaction], Counts]

    @property
    def mark(self) -> str:
        return f"{self.step}/{self.table.name}"


_DERIVED_TABLE_TASKS = (
    Task(COMPUTE_METRICS, ROLLING_STATS, steps.store_rolling_stats),
    Task(COMPUTE_METRICS, SEASON_SUMMARY, steps.store_season_summary),
    Task(DETECT_OUTLIERS, OUTLIERS, steps.detect_outliers),
)


@dataclass(frozen=True)
class Rebuild:
    """A full rebuild of ``store`` from raw team and player data, with configurable tasks for loading game logs."""

    store: Store
    raw_teams: DataFrame
    raw_players: DataFrame
    loading: Sequence[Task]

    @classmethod
    def from_service(
        cls,
        store: Store,
        raw_teams_df: DataFrame,
        raw_players_df: DataFrame,
        service: Service,
        season: str = DEFAULT_SEASON,
        policy: FetchPolicy = DEFAULT_POLICY,
    ) -> Rebuild:
        """Create a rebuild that fetches each active player's season. Per-player failures are counted but not fatal.

        The slow, rate-limited fetch is a separate task, so resuming after a later failure does not call the API again.
        """
        fetch_task = Task(
            LOAD_GAMES,
            FETCHED_RESPONSES,
            lambda tx: steps.fetch_responses(
                tx, tx.read(PLAYERS), service, season, policy
            ),
        )
        load_task = Task(
            LOAD_GAMES, GAME_LOGS, lambda tx: steps.load_answers(tx) | _count_games(tx)
        )
        return cls(store, raw_teams_df, raw_players_df, (fetch_task, load_task))

    @classmethod
    def from_landed(
        cls,
        store: Store,
        raw_teams_df: DataFrame,
        raw_players_df: DataFrame,
        raw_logs_df: DataFrame,
    ) -> Rebuild:
        """Create a rebuild that loads the active players' game logs from landed files."""

        def load_games(tx: Transaction) -> Counts:
            active_ids_df = lists.active_player_ids(tx.read(PLAYERS))
            active_logs_df = lookup_join(
                raw_logs_df, active_ids_df, "player_id", "left_semi", spread_by=["seq"]
            )
            return steps.load_landed(tx, materialize(active_logs_df)) | _count_games(tx)

        return cls(
            store,
            raw_teams_df,
            raw_players_df,
            (Task(LOAD_GAMES, GAME_LOGS, load_games),),
        )

    def run(
        self, run_id: str | None = None, stop_after: Table | None = None
    ) -> RunRecord:
        """Build and publish, quarantining invalid records. Raises ``StepFailed`` at the first step that fails.

        If ``stop_after`` is set, the run stops without publishing once that table is written.
        """
        with self._attempt(run_id) as run:
            self._build(run, stop_after)
            if stop_after is None:
                self._publish(run)
        return run

    def run_strict(self, run_id: str | None = None) -> RunRecord:
        """Publish only if no record violates a constraint; otherwise return a failed run with the first failing step.

        ``bad_rows`` is computed for every step on the rows accepted by earlier steps, so a single attempt reports
        all violations.
        """
        with self._attempt(run_id) as run:
            invalid_team_count, invalid_player_count, _ = run_concurrently(
                self.store.spark,
                lambda: lists.count_constraint_violations(self.raw_teams, TEAMS),
                lambda: lists.count_constraint_violations(self.raw_players, PLAYERS),
                lambda: self._build(run, stop_after=GAME_LOGS),
            )
            key_violations_df = find_key_violations(
                self.store.draft(run.run_id).read(GAME_LOGS), ["player_id", "game_date"]
            )
            key_violation_count = (
                key_violations_df.agg(F.sum("row_count")).first()[0] or 0
            )
            run.bad_rows = dict(
                zip(
                    STEPS,
                    (
                        invalid_team_count + invalid_player_count,
                        run.counts["rows_rejected"],
                        key_violation_count,
                        0,
                    ),
                )
            )
            failed_steps = [step for step in STEPS if run.bad_rows[step]]
            if failed_steps:
                run.fail(
                    failed_steps[0],
                    f"{run.bad_rows[failed_steps[0]]} rows break a constraint",
                )
            else:
                self._build(run)
                self._publish(run)
        return run

    def _build(self, run: RunRecord, stop_after: Table | None = None) -> None:
        draft = self.store.draft(run.run_id)
        for task in (
            Task(LOAD_LISTS, PLAYERS, self._load_lists),
            *self.loading,
            *_DERIVED_TABLE_TASKS,
        ):
            try:
                with draft.transaction() as tx:
                    if task.mark not in tx.marks:
                        tx.marks[task.mark] = task.work(tx)
                        log.info("Finished %s: %s", task.mark, tx.marks[task.mark])
            except Exception as error:
                raise StepFailed(task.step, error) from error
            run.counts |= tx.marks[task.mark]
            if task.table == stop_after:
                return

    def _load_lists(self, tx: Transaction) -> Counts:
        return steps.load_lists(tx, self.raw_teams, self.raw_players)

    def _publish(self, run: RunRecord) -> None:
        """Publish the run idempotently, so that rerunning it later cannot overwrite newer tables."""
        with self.store.transaction() as tx:
            published_run_ids = tx.marks.setdefault("published_runs", [])
            if run.run_id not in published_run_ids:
                tx.drop(steps.APPLIED_SEQS)
                tx.adopt(self.store.draft(run.run_id))
                published_run_ids.append(run.run_id)
        run.outcome = "succeeded"

    @contextmanager
    def _attempt(self, run_id: str | None) -> Iterator[RunRecord]:
        now = datetime.now(UTC)
        start_time = time.monotonic()
        attempt_id = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        run = RunRecord(run_id or attempt_id, now.isoformat())
        try:
            yield run
        except Exception as error:
            run.fail(getattr(error, "step", None), str(error))
            raise
        finally:
            run.elapsed_seconds = time.monotonic() - start_time
            _get_run_log_folder(self.store).add_json(f"{attempt_id}.json", asdict(run))


def read_run_history(store: Store) -> DataFrame:
    """Return every rebuild attempt for the store, oldest first, with the fields of ``RunRecord``."""
    log_folder = _get_run_log_folder(store)
    if not log_folder.names():
        return create_report_df(store.spark, [], _RUN_SCHEMA)
    return (
        store.spark.read.schema(_RUN_SCHEMA).json(log_folder.path).orderBy("started_at")
    )


def _count_games(tx: Transaction) -> Counts:
    """Return the game log count from the rows written, which is exact because a rebuild writes each game once."""
    return {GAME_LOGS.name: tx.rows_written(GAME_LOGS)}


def _get_run_log_folder(store: Store) -> Folder:
    return Folder(store.spark, store.path("runs"))
