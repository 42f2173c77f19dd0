"""Change data capture for the daily feed: emit new records and corrections, and drop unchanged duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from hoopledger.ingest.box_scores import accepted_rows, read_landed
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.timeline import Timeline
from hoopledger.plans import steps
from hoopledger.schemas import UPDATABLE_COLUMNS, GAME_LOGS, Table
from hoopledger.session import run_concurrently
from hoopledger.sources.scratch import materialize, materialize_with_metrics
from hoopledger.sources.store import Store, Transaction
from hoopledger.streaming.feed import process_available_box_scores

log = logging.getLogger(__name__)

CHANGE_FEED = Table(
    "change_feed",
    {
        "seq": "bigint",
        **GAME_LOGS.pick(*GAME_LOGS.key),
        "revision": "int",
        **GAME_LOGS.pick(*UPDATABLE_COLUMNS),
    },
    key=("seq",),
    clustered_by=GAME_LOGS.clustered_by,
)

# Every accepted row that has been processed, whether or not it was emitted.
SEEN_ROWS = Table(
    "change_feed_sightings",
    CHANGE_FEED.pick("seq", *GAME_LOGS.key),
    key=("seq",),
    clustered_by=GAME_LOGS.clustered_by,
)

LATE_ROWS = Table(
    "change_feed_late_rows",
    {
        **CHANGE_FEED.pick("seq", *GAME_LOGS.key, *UPDATABLE_COLUMNS),
        "overtaken_by": "bigint",
    },
    key=("seq",),
)

_JOB_NAME = "change_feed"


def follow_changes(store: Store, landing: str, max_files: int | None = None) -> None:
    """Append incoming rows that have a new key or change an updatable column to ``CHANGE_FEED``, then stop.

    The feed also serves as the job's state: rows are compared with their key's latest revision, regardless of age.
    Micro-batches are bounded by ``seq``, so file arrival order within a run does not matter. Because the feed is
    append-only, a row that arrives after a higher ``seq`` was processed for its key goes to ``LATE_ROWS``.
    """

    def apply_batch(tx: Transaction, landed: DataFrame) -> None:
        _append_to_feed(
            tx,
            steps.build_landed_batch(
                tx, _with_earlier_rows(landed, landing) if max_files else landed
            ),
        )

    with store.transaction() as tx:
        run_concurrently(
            tx.spark, lambda: tx.create(CHANGE_FEED), lambda: tx.create(LATE_ROWS)
        )
    process_available_box_scores(store, landing, _JOB_NAME, apply_batch, max_files)


def compute_new_revisions(incoming: DataFrame, emitted: DataFrame) -> DataFrame:
    """Return the accepted ``incoming`` rows that differ from the previous row for their key.

    Revision numbers continue from those in ``emitted``.
    """
    key = list(GAME_LOGS.key)
    values = struct(*UPDATABLE_COLUMNS)
    latest = emitted.groupBy(*key).agg(
        F.max("seq").alias("seq"),
        max_by(values, "seq").alias("values"),
        F.max("revision").alias("emitted"),
    )
    combined = latest.unionByName(
        incoming.select(*key, "seq", values.alias("values")), allowMissingColumns=True
    )
    timeline = Timeline.of(
        materialize(combined), key, [isnull("emitted"), "seq"], before=1
    )
    return (
        timeline.with_columns(
            {"differs": ~col("values").eqNullSafe(lag("values").over(timeline.window))}
        )
        .with_running_totals(
            {"revision": coalesce("emitted", col("differs").cast("int"))}
        )
        .rows()
        .filter("differs AND emitted IS NULL")
        .select("seq", *key, col("revision").cast("int"), "values.*")
    )


def _with_earlier_rows(batch: DataFrame, landing: str) -> DataFrame:
    """Return all rows up to the batch's maximum ``seq``, from both its own files and files not yet processed."""
    max_seq, min_landed_micros = batch.agg(
        F.max("seq"), F.min(unix_micros("landed_at"))
    ).first()
    if max_seq is None:
        return batch
    pending = read_landed(
        batch.sparkSession, landing, since=timestamp_micros(lit(min_landed_micros))
    )
    return pending.filter(col("seq") <= max_seq)


def _append_to_feed(tx: Transaction, batch: steps.ValidatedBatch) -> None:
    seen = batch.nearby(tx.read_or_empty(SEEN_ROWS))
    incoming = accepted_rows(batch.rows).select(*LATE_ROWS.columns[:-1])
    max_seq_by_key = seen.groupBy(*GAME_LOGS.key).agg(
        F.max("seq").alias("overtaken_by")
    )
    unseen = incoming.dropDuplicates(["seq"]).join(seen, "seq", "left_anti")
    is_late = expr("(seq < overtaken_by) IS TRUE")
    unseen, counts = materialize_with_metrics(
        lookup_join(
            unseen,
            max_seq_by_key,
            GAME_LOGS.key,
            "left",
            spread_by=["seq"],
            skewed_like=incoming,
        ),
        late=count_if(is_late),
    )
    if counts["late"]:
        log.warning(
            "%d rows came too late for the change feed; see %s",
            counts["late"],
            LATE_ROWS.name,
        )
        tx.append(LATE_ROWS, unseen.filter(is_late))
    run_concurrently(
        tx.spark,
        lambda: tx.append(
            CHANGE_FEED,
            compute_new_revisions(
                unseen.filter(~is_late), batch.nearby(tx.read(CHANGE_FEED))
            ),
        ),
        lambda: tx.append(SEEN_ROWS, unseen),
    )
