"""Alerts for daily loads that change a player's status to hot, cold or back to normal.

A day is closed, and its alerts emitted, only once it is complete. A change that is reverted within the same day
therefore emits no alert, regardless of micro-batch boundaries. Until then, the day's rows are buffered in
``PENDING_SCORES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    dense_rank,
    greatest,
    lag,
    lead,
    lit,
    struct,
)

from hoopledger.analytics.metrics import (
    DEFAULT_RULE,
    RECENT_GAMES,
    ROLLING_PLACES,
    FormRule,
    baseline_columns,
    last_games,
)
from hoopledger.functions.columns import aliased
from hoopledger.functions.numbers import round_metric
from hoopledger.functions.ordering import latest_first
from hoopledger.functions.statistics import Moments
from hoopledger.ingest.box_scores import accepted_rows
from hoopledger.operators.lookup import build_pushdown_filter, prefilter_by_keys
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.operators.sieve import apply_bloom_filter, bloom_filter_join
from hoopledger.plans import steps
from hoopledger.schemas import GAME_LOGS, Table
from hoopledger.session import run_concurrently
from hoopledger.sources.scratch import materialize_with_metrics
from hoopledger.sources.store import Store, Transaction, cluster_by_range
from hoopledger.streaming.feed import process_available_box_scores

STATUS_ALERTS = Table(
    "status_alerts",
    {
        "run_date": "date",
        "player_id": "bigint",
        "old_status": "string",
        "new_status": "string",
        "pts_zscore": "double",
    },
    key=("run_date", "player_id"),
)

_GAME_KEY = ["player_id", "game_id"]

# A game's date comes from its ``first_seq`` row and its points from its ``last_seq`` row.
# Both sequence numbers are null for rows from the initial load.
_SCORE_COLUMNS = {
    **GAME_LOGS.pick(*_GAME_KEY, "game_date", "points"),
    "first_seq": "bigint",
    "last_seq": "bigint",
}
CLOSED_SCORES = Table(
    "alert_closed_scores",
    _SCORE_COLUMNS,
    key=tuple(_GAME_KEY),
    clustered_by=tuple(_GAME_KEY),
)
PENDING_SCORES = Table("alert_waiting_scores", {**_SCORE_COLUMNS, "day": "int"})

# Days are counted from 1970-01-01. This sentinel represents all previously closed days.
_BASELINE_DAY = -(2**31)
_CLOSED_THROUGH_MARK = "alerts/closed_through"


def initialize_alerts(tx: Transaction, game_logs: DataFrame) -> None:
    """Initialize the alert tables, with ``game_logs`` as the baseline for the first day.

    Games are clustered by player so that closing a day can aggregate them before any shuffle.
    """
    initial_scores = game_logs.selectExpr(
        *_GAME_KEY, "game_date", "points", "NULL AS first_seq", "NULL AS last_seq"
    )
    run_concurrently(
        tx.spark,
        lambda: tx.replace(
            CLOSED_SCORES, cluster_by_range(initial_scores, CLOSED_SCORES)
        ),
        lambda: tx.truncate(PENDING_SCORES),
        lambda: tx.truncate(STATUS_ALERTS),
    )
    tx.marks[_CLOSED_THROUGH_MARK] = _BASELINE_DAY


def follow_status_alerts(
    store: Store,
    landing: str,
    rule: FormRule = DEFAULT_RULE,
    max_files: int | None = None,
) -> None:
    """Append alerts for newly completed days to ``STATUS_ALERTS``, then stop.

    A day is complete once rows for a later day arrive, or when ``close_pending_day`` is called. Late rows for a
    closed day do not change its alerts; they take effect on the next day that has any fetched data. The first run
    initializes its state from the store's ``game_logs``.
    """
    with store.transaction() as tx:
        if not tx.has(CLOSED_SCORES):
            initialize_alerts(tx, tx.read(GAME_LOGS))

    def buffer_batch(tx: Transaction, batch: DataFrame) -> None:
        arrival_exprs = (
            "seq AS first_seq",
            "seq AS last_seq",
            "unix_date(date(fetched_at)) AS day",
        )
        tx.append(
            PENDING_SCORES,
            accepted_rows(steps.validate_landed(tx, batch)).selectExpr(
                "*", *arrival_exprs
            ),
        )

    process_available_box_scores(
        store, landing, "status_alerts", buffer_batch, max_files
    )
    _close_complete_days(store, rule, with_newest=False)


def close_pending_day(store: Store, rule: FormRule = DEFAULT_RULE) -> None:
    """Mark the latest pending day as complete and append its alerts."""
    _close_complete_days(store, rule, with_newest=True)


def _close_complete_days(store: Store, rule: FormRule, with_newest: bool) -> None:
    with store.transaction() as tx:
        pending = tx.read(PENDING_SCORES).filter(
            col("day") > tx.marks[_CLOSED_THROUGH_MARK]
        )
        open_days = sorted(day for (day,) in pending.select("day").distinct().collect())
        if complete_days := open_days if with_newest else open_days[:-1]:
            _close_days(tx, complete_days[0], complete_days[-1], rule)


def _close_days(tx: Transaction, first_day: int, last_day: int, rule: FormRule) -> None:
    """Close a range of days in one pass, reading only the affected players' history. Later rows stay pending."""
    pending = tx.read(PENDING_SCORES)
    to_close = pending.filter(col("day") <= last_day).withColumn(
        "day", greatest("day", lit(first_day))
    )
    history = prefilter_by_keys(
        tx.read(CLOSED_SCORES).filter(build_pushdown_filter(to_close, "player_id")),
        to_close.select("player_id").distinct(),
    )
    candidates = apply_bloom_filter(
        history, to_close.select(*_GAME_KEY), tx.rows_written(PENDING_SCORES)
    )
    matched = candidates.join(
        to_close.select(*_GAME_KEY).distinct(), _GAME_KEY, "left_semi"
    ).withColumn("day", lit(_BASELINE_DAY))
    is_baseline = col("day") == _BASELINE_DAY
    versions, counts = materialize_with_metrics(
        _build_score_versions(matched.unionByName(to_close)),
        revisited=count_if(is_baseline),
    )
    unchanged = bloom_filter_join(
        history,
        versions.filter(is_baseline).select(*_GAME_KEY),
        _GAME_KEY,
        "left_anti",
        counts["revisited"],
    )
    latest_versions = versions.filter("until IS NULL").withColumn(
        "new", col("first_day") > _BASELINE_DAY
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append(
            STATUS_ALERTS, _detect_status_changes(history, unchanged, versions, rule)
        ),
        lambda: tx.upsert(CLOSED_SCORES, latest_versions, new="new"),
        lambda: tx.replace(PENDING_SCORES, pending.filter(col("day") > last_day)),
    )
    tx.marks[_CLOSED_THROUGH_MARK] = last_day


def _build_score_versions(scores: DataFrame) -> DataFrame:
    """Build one version per game key and day with data, valid from ``day`` (inclusive) to ``until`` (exclusive)."""
    running_window = Window.partitionBy(*_GAME_KEY).orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scores.groupBy(*_GAME_KEY, "day")
        .agg(
            F.min(struct("first_seq", "game_date")).alias("first"),
            F.max(struct("last_seq", "points")).alias("last"),
        )
        .withColumns(
            {
                "first": F.min("first").over(running_window),
                "last": F.max("last").over(running_window),
            }
        )
        .select(*_GAME_KEY, "day", "first.*", "last.*")
        .withColumns(
            {
                "until": lead("day").over(running_window),
                "replaced_points": lag("points").over(running_window),
                "first_day": F.min("day").over(full_window),
                "moves": F.min("game_date").over(full_window)
                < F.max("game_date").over(full_window),
            }
        )
    )


def _detect_status_changes(
    history: DataFrame, unchanged: DataFrame, versions: DataFrame, rule: FormRule
) -> DataFrame:
    """Return an alert for each day on which a player's status changed.

    The rows per player in the join and windows scale with the number of days closed, not the number of games.
    """
    baselines = _compute_daily_baselines(history, versions)
    effective_versions = baselines.join(
        _find_recent_candidates(unchanged, versions), "player_id"
    ).filter("since <= day AND (until IS NULL OR day < until)")
    return (
        top_n_per_key(
            effective_versions, ["player_id", "day"], latest_first(), RECENT_GAMES
        )
        .groupBy(*baselines.columns)
        .agg(round_metric(avg("points"), ROLLING_PLACES).alias("pts_recent5"))
        .withColumns(rule.verdict())
        .withColumn(
            "old_status",
            lag("status", 1, "normal").over(
                Window.partitionBy("player_id").orderBy("day")
            ),
        )
        .filter(f"day > {_BASELINE_DAY} AND status != old_status")
        .selectExpr(
            "date_from_unix_date(day) AS run_date",
            "player_id",
            "old_status",
            "status AS new_status",
            "pts_zscore",
        )
    )


def _compute_daily_baselines(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each player's season baseline initially and after each day with data, using running sums of deltas."""
    daily_changes = versions.filter(col("day") > _BASELINE_DAY).select(
        "player_id", "day", "points", "replaced_points"
    )
    initial_scores = history.select(
        "player_id", lit(_BASELINE_DAY), "points", lit(None)
    )
    added = Moments.of_group(col("points"))
    replaced = Moments.of_group(col("replaced_points"))
    running_window = Window.partitionBy("player_id").orderBy("day")
    return (
        daily_changes.union(initial_scores)
        .groupBy("player_id", "day")
        .agg(
            *(
                (new - old).alias(name)
                for name, new, old in zip(Moments._fields, added, replaced)
            )
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in Moments._fields}
        )
        .select("player_id", "day", *aliased(baseline_columns(Moments.from_columns())))
    )


def _find_recent_candidates(unchanged: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the game versions that could be among a player's last five games on any day.

    Games are never deleted, so such a game is also among the last five of its own group: the unchanged games, or
    those with the same ``first_day``. The exception is a game whose date changes because a row with a lower
    ``seq`` was fetched on a later day. Those games are always kept.
    """
    # Versions of the same game tie, so ``dense_rank`` keeps or drops them together.
    # Spark also applies the rank limit before the shuffle for ``dense_rank``.
    recency_rank = dense_rank().over(
        Window.partitionBy("player_id", "first_day").orderBy(*latest_first())
    )
    fixed_date_versions = (
        versions.filter("moves IS NOT TRUE")
        .withColumn("place", recency_rank)
        .filter(col("place") <= RECENT_GAMES)
    )
    game_columns = (*_GAME_KEY, "game_date", "points")
    candidates = (
        fixed_date_versions.drop("place")
        .union(versions.filter("moves"))
        .selectExpr(*game_columns, "day AS since", "until")
    )
    return candidates.union(
        last_games(unchanged).select(*game_columns, lit(_BASELINE_DAY), lit(None))
    )
