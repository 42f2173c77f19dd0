"""Incrementally update box scores and their derived tables as new files arrive.

There is no watermark, because corrections must be applied however late they arrive. The stored tables serve as
the state, and each micro-batch reads and writes only the rows of affected players.

Files may arrive out of order or more than once: precedence is determined by ``seq``, not by arrival time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, nullif

from hoopledger.analytics import metrics, reports
from hoopledger.operators.lookup import MAX_LISTED_VALUES, lookup_join
from hoopledger.operators.sieve import apply_bloom_filter, bloom_filter_join
from hoopledger.plans import steps
from hoopledger.plans.dashboard import TEAM_COMPARISON
from hoopledger.schemas import (
    GAME_LOGS,
    OUTLIERS,
    ROLLING_STATS,
    SEASON_SUMMARY,
    TEAMS,
    Table,
)
from hoopledger.session import run_concurrently
from hoopledger.sources.scratch import materialize, materialize_with_metrics
from hoopledger.sources.store import Store, Transaction
from hoopledger.streaming.feed import process_available_box_scores
from hoopledger.streaming.seasons import LOOKBACK_GAMES, Seasons

ROSTER_TOTALS = Table(
    "roster_totals",
    dict.fromkeys(
        ["team_id", "player_id", "lines", "scored_games", "points"], "bigint"
    ),
    key=("team_id", "player_id"),
    removed_if_null="lines",
)

_JOB_NAME = "box_scores"
_BACKFILL_MARK = "current/team_ids"


@dataclass(frozen=True)
class MaterializedView:
    """Tables derived from ``game_logs``, with functions for a full ``build`` and an incremental ``update``.

    ``update`` receives the batch's changed rows, or the affected players' ``Seasons`` if ``needs_seasons`` is set.
    """

    name: str
    build: Callable[[Transaction], object]
    update: Callable[[Transaction, DataFrame | Seasons], object]
    needs_seasons: bool

    @property
    def mark(self) -> str:
        return f"current/{self.name}"


def follow_box_scores(
    store: Store,
    landing: str,
    views: Sequence[MaterializedView] = (),
    max_files: int | None = None,
) -> None:
    """Merge new files into ``game_logs`` and update ``views`` in the same commit, then stop.

    Rejected rows are quarantined and missing team ids are backfilled. Rerunning without new files is a no-op.
    """
    with store.transaction() as tx:
        _rebuild_stale_views(tx, views)
    process_available_box_scores(
        store, landing, _JOB_NAME, partial(_merge_and_update, views=views), max_files
    )


def incremental_refresh(
    store: Store, landing: str, max_files: int | None = None
) -> None:
    """Run ``follow_box_scores`` for the rolling stats, season summary and outliers tables."""
    follow_box_scores(store, landing, (ROLLING_VIEW, FORM_VIEW), max_files)


def _rebuild_stale_views(tx: Transaction, views: Sequence[MaterializedView]) -> None:
    """Backfill team ids and rebuild views if another job has changed the source tables since the last run."""
    tx.create(GAME_LOGS)
    if tx.marks.get(_BACKFILL_MARK) != _get_source_versions(tx):
        steps.backfill_team_ids(tx)
    stale_views = [
        view for view in views if tx.marks.get(view.mark) != _get_source_versions(tx)
    ]
    run_concurrently(tx.spark, *(partial(view.build, tx) for view in stale_views))
    _mark_current(tx, views)


def _merge_and_update(
    tx: Transaction, landed: DataFrame, views: Sequence[MaterializedView]
) -> None:
    batch = steps.build_landed_batch(tx, landed)
    merge_plan = steps.plan_merge(tx, batch)
    before = tx.read(GAME_LOGS).filter(batch.players)
    changes = merge_plan.rows.filter("changed")

    def update_views() -> None:
        seasons = (
            _get_affected_seasons(before, merge_plan)
            if any(view.needs_seasons for view in views)
            else None
        )
        run_concurrently(
            tx.spark,
            *(
                partial(v.update, tx, seasons if v.needs_seasons else changes)
                for v in views
            ),
        )

    run_concurrently(
        tx.spark,
        lambda: steps.apply_merge(tx, merge_plan),
        lambda: steps.quarantine_landed(tx, batch.rows),
        update_views,
    )
    _mark_current(tx, views)


def _get_source_versions(tx: Transaction) -> list[str]:
    return [tx.version(GAME_LOGS), tx.version(TEAMS)]


def _mark_current(tx: Transaction, views: Sequence[MaterializedView]) -> None:
    tx.marks.update(
        dict.fromkeys(
            [_BACKFILL_MARK, *(view.mark for view in views)], _get_source_versions(tx)
        )
    )


def _get_affected_seasons(before: DataFrame, merge_plan: steps.MergePlan) -> Seasons:
    """Return all post-merge games for at least the affected players, with ``changed`` and ``inserted`` flags.

    A restated game may have a new date, so all of that player's games are flagged as changed. The result is
    materialized only when few players are affected, since otherwise the copy would be nearly as large as the table.
    """
    key = GAME_LOGS.key
    changes = merge_plan.rows.filter("changed")
    columns = (*key, "game_date", *metrics.HEADLINE_STATS, "minutes")
    affected_players, counts = materialize_with_metrics(
        changes.groupBy("player_id").agg(bool_or("restated").alias("restated")),
        restated=count_if("restated"),
    )
    candidates = apply_bloom_filter(
        before.select(*columns), affected_players.select("player_id"), counts["rows"]
    )
    unchanged = bloom_filter_join(
        candidates,
        changes.filter("NOT inserted").select(*key),
        key,
        "left_anti",
        merge_plan.revised,
    )
    if counts["restated"]:
        restated_players = materialize(affected_players.filter("restated"))
        unchanged = lookup_join(
            unchanged,
            restated_players,
            "player_id",
            "left",
            spread_by=["game_id"],
            skewed_like=before,
        )
    else:
        unchanged = unchanged.withColumn("restated", lit(False))
    flagged = unchanged.selectExpr(
        *columns, "restated IS TRUE AS changed", "false AS inserted"
    )
    games = flagged.union(changes.select(*flagged.columns))
    return Seasons.of(
        materialize(games) if counts["rows"] <= MAX_LISTED_VALUES else games
    )


def _update_rolling(tx: Transaction, seasons: Seasons) -> None:
    """Upsert only the rolling means whose window contains a changed game."""
    columns = (*metrics.HEADLINE_STATS, "changed", "inserted")
    timeline = metrics.player_timeline(
        seasons.near_changes(),
        *columns,
        before=LOOKBACK_GAMES,
        rows=seasons.counts["near_games"],
    )
    timeline = timeline.with_columns(
        {"revised": F.max("changed").over(timeline.trailing(LOOKBACK_GAMES + 1))}
    )
    tx.upsert(
        ROLLING_STATS,
        metrics.with_rolling_means(timeline).rows().filter("revised"),
        new="inserted",
    )


def _build_form(tx: Transaction) -> None:
    steps.store_season_summary(tx)
    latest_games = Seasons.of(
        tx.read(GAME_LOGS).withColumn("changed", lit(False))
    ).latest()
    steps.store_outliers(
        tx,
        metrics.classify_form(
            tx.read(SEASON_SUMMARY), metrics.recent_form(latest_games)
        ),
    )


def _update_form(tx: Transaction, seasons: Seasons) -> None:
    """Upsert the season summary and form status of affected players.

    Players with too few games get a null status, which acts as a tombstone for any existing row.
    """
    summary = materialize(
        seasons.of_changed_players(metrics.season_summary(seasons.games))
    )
    classified = metrics.classify_form(summary, metrics.recent_form(seasons.latest()))
    tombstones = summary.filter(~metrics.DEFAULT_RULE.established).select("player_id")
    statuses = classified.unionByName(tombstones, allowMissingColumns=True)
    run_concurrently(
        tx.spark,
        partial(tx.upsert, SEASON_SUMMARY, summary),
        partial(tx.upsert, OUTLIERS, statuses),
    )


def _build_teams(tx: Transaction) -> None:
    tx.replace(ROSTER_TOTALS, reports.roster_totals(tx.read(GAME_LOGS)))
    tx.replace(
        TEAM_COMPARISON, reports.compare_rosters(tx.read(ROSTER_TOTALS), tx.read(TEAMS))
    )


def _update_teams(tx: Transaction, changes: DataFrame) -> None:
    """Add new rows to the roster totals, subtract replaced rows, and refresh the comparison for affected team names."""
    key, (_, _, *sum_columns) = list(ROSTER_TOTALS.key), ROSTER_TOTALS.columns
    stack_expr = "stack(2, team_id, points, 1L, previous.team_id, previous.points, -1L) AS (team_id, points, sign)"
    deltas = changes.selectExpr("player_id", stack_expr).filter("team_id IS NOT NULL")
    deltas = deltas.selectExpr(
        *key, "sign", "sign * int(points IS NOT NULL)", "sign * coalesce(points, 0)"
    )

    def sum_by_key(df: DataFrame) -> DataFrame:
        return (
            df.toDF(*ROSTER_TOTALS.columns)
            .groupBy(key)
            .sum(*sum_columns)
            .toDF(*ROSTER_TOTALS.columns)
        )

    deltas, counts = materialize_with_metrics(sum_by_key(deltas))
    previous_totals = apply_bloom_filter(
        tx.read(ROSTER_TOTALS), deltas.select(key), counts["rows"]
    ).join(deltas, key, "left_semi")
    updated_totals = sum_by_key(previous_totals.union(deltas))
    tx.upsert(
        ROSTER_TOTALS, updated_totals.withColumn("lines", nullif("lines", lit(0)))
    )

    teams = tx.read(TEAMS)
    affected_teams = teams.join(
        deltas.select("team_id").distinct(), "team_id", "left_semi"
    )
    affected_names = materialize(
        affected_teams.select(col("full_name").alias("name")).distinct()
    )
    matching_teams = teams.join(affected_names, expr("full_name <=> name"), "left_semi")
    unchanged = tx.read(TEAM_COMPARISON).join(
        affected_names, expr("team <=> name"), "left_anti"
    )
    tx.replace(
        TEAM_COMPARISON,
        unchanged.unionByName(
            reports.compare_rosters(tx.read(ROSTER_TOTALS), matching_teams)
        ),
    )


ROLLING_VIEW = MaterializedView(
    "rolling_stats", steps.store_rolling_stats, _update_rolling, needs_seasons=True
)
FORM_VIEW = MaterializedView(
    "player_form", _build_form, _update_form, needs_seasons=True
)
TEAM_VIEW = MaterializedView(
    "team_comparison", _build_teams, _update_teams, needs_seasons=False
)
ALL_VIEWS = (ROLLING_VIEW, FORM_VIEW, TEAM_VIEW)
