"""Monitors for the feed and the statistics API calls. Files may land in any order; late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    window,
)

from hoopledger.operators.lookup import prefilter_by_keys
from hoopledger.plans import steps
from hoopledger.schemas import Table
from hoopledger.sources.scratch import materialize
from hoopledger.sources.store import Store, Transaction
from hoopledger.streaming.feed import (
    read_call_log_stream,
    process_available_batches,
    process_available_box_scores,
)

FEED_ACTIVITY = Table(
    "feed_activity",
    {
        "hour_start": "timestamp_ntz",
        "player_id": "bigint",
        "landed": "bigint",
        "late": "bigint",
        "max_delay_days": "int",
    },
)

FEED_HOURS = Table(
    "feed_hours",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(["landed", "rejected", "players", "late"], "bigint"),
        "max_delay_days": "int",
    },
    key=("hour_start",),
)

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(["calls", "throttled", "unanswered", "errors"], "bigint"),
        "mean_elapsed_ms": "double",
    },
    key=("window_start",),
)

ALLOWED_LATENESS_DAYS = 1

# Kept low: there are 288 windows a day regardless of call volume, and every state partition writes a file per batch.
_WINDOW_PARTITIONS = 4

# Built from the wall-clock fields because ``date_trunc`` would depend on the session time zone.
_HOUR_START_EXPR = "timestampadd(HOUR, hour(fetched_at), CAST(date(fetched_at) AS timestamp_ntz)) AS hour_start"


def follow_feed_hours(store: Store, landing: str, max_files: int | None = None) -> None:
    """Incrementally update ``FEED_HOURS``: volume, rejected rows, distinct players and lateness per fetch hour.

    Distinct counts are not additive across batches, so each batch appends its totals per hour and player to
    ``FEED_ACTIVITY``, and the affected hours are recomputed from that table.
    """

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        # A stream restarted from scratch rereads every file, so batch 0 overwrites the existing totals.
        write = tx.replace if tx.marks[FEED_HOURS.name]["batch"] == 0 else tx.append
        write(FEED_ACTIVITY, aggregate_feed_activity(steps.validate_landed(tx, batch)))
        affected_hours = materialize(batch.selectExpr(_HOUR_START_EXPR).distinct())
        tx.upsert(
            FEED_HOURS,
            feed_hours(prefilter_by_keys(tx.read(FEED_ACTIVITY), affected_hours)),
        )

    with store.transaction() as tx:
        tx.create(FEED_HOURS)
    process_available_box_scores(
        store, landing, FEED_HOURS.name, apply_batch, max_files
    )


def aggregate_feed_activity(validated: DataFrame) -> DataFrame:
    """Aggregate validated rows by hour and player, counting rejected rows under a null ``player_id``."""
    rows = validated.selectExpr(
        _HOUR_START_EXPR,
        "if(reason IS NULL, player_id, NULL) AS player_id",
        "if(reason IS NULL, datediff(date(fetched_at), game_date), NULL) AS delay",
    )
    return rows.groupBy("hour_start", "player_id").agg(
        count("*").alias("landed"),
        count_if(col("delay") > ALLOWED_LATENESS_DAYS).alias("late"),
        F.max("delay").alias("max_delay_days"),
    )


def feed_hours(activity: DataFrame) -> DataFrame:
    """Roll up any number of ``aggregate_feed_activity`` results into hourly metrics."""
    return activity.groupBy("hour_start").agg(
        F.sum("landed").alias("landed"),
        expr("sum(if(player_id IS NULL, landed, 0)) AS rejected"),
        count_distinct("player_id").alias("players"),
        F.sum("late").alias("late"),
        F.max("max_delay_days").alias("max_delay_days"),
    )


def follow_fetch_health(
    store: Store, landing: str, max_files: int | None = None
) -> None:
    """Update ``FETCH_HEALTH`` with a streaming aggregation that keeps one small state row per window."""
    with store.transaction() as tx:
        tx.create(FETCH_HEALTH)
    windows = fetch_health(read_call_log_stream(store.spark, landing, max_files))
    process_available_batches(
        windows,
        store,
        FETCH_HEALTH.name,
        lambda tx, updated: tx.upsert(FETCH_HEALTH, updated),
        _WINDOW_PARTITIONS,
    )


def fetch_health(
    calls: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Aggregate throttled, unanswered and failed calls and mean latency per sliding window (streaming or batch)."""
    return (
        calls.groupBy(window("requested_at", window_duration, slide_duration))
        .agg(
            count("*").alias("calls"),
            count_if(col("http_status") == 429).alias("throttled"),
            count_if(isnull("http_status")).alias("unanswered"),
            count_if(~col("http_status").isin(200, 429)).alias("errors"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
        .select(col("window.start").alias("window_start"), *FETCH_HEALTH.columns[1:])
    )
