"""Statistics API clients: a live client and one that replays recorded responses."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hoopledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_SEASON = "2024-25"

_LIVE_CALL_SCHEMA = pa.schema(
    {
        "player_id": pa.int64(),
        "turn": pa.int32(),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and rate limit settings for API calls. Durations are in seconds."""

    attempts: int = 3
    timeout: float = 30.0
    retry_wait: float = 2.0
    player_interval: float = 0.6


DEFAULT_POLICY = FetchPolicy()


class Service(Protocol):
    """Interface for fetching players' season data."""

    def call(
        self, player_ids: DataFrame, season: str, policy: FetchPolicy, journal_path: str
    ) -> DataFrame:
        """Return a call log covering at least the given players.

        The columns are ``player_id, turn, request_id, http_status, elapsed_ms, body``, where ``turn`` orders a
        player's attempts. ``journal_path`` is a folder that is reused until the fetch is committed.
        """


def first_result_set(body: str | None) -> dict | None:
    """Return the response's first result set if it has ``headers`` and ``rowSet`` lists, otherwise ``None``.

    The body must be a single complete JSON value, of any size. Duplicate keys take the last value. ``NaN`` is
    rejected as invalid JSON.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        result_set = json.loads(body, parse_constant=reject_constant)["resultSets"][0]
        return (
            result_set
            if isinstance(result_set["headers"], list)
            and isinstance(result_set["rowSet"], list)
            else None
        )
    except (ValueError, TypeError, LookupError, RecursionError):
        return None


@dataclass(frozen=True)
class RecordedService:
    """Replays a call log, treating a player's calls for the season as attempts in ``request_id`` order."""

    responses: DataFrame

    def call(
        self,
        player_ids: DataFrame,
        season: str,
        policy: FetchPolicy,
        journal_path: str | None = None,
    ) -> DataFrame:
        return self.responses.filter(col("season") == season).withColumn(
            "turn", col("request_id")
        )


@dataclass(frozen=True)
class HttpTransport:
    """Sends a GET request to a URL with ``{player_id}`` and ``{season}`` placeholders."""

    url_template: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(
        self, player_id: int, season: str, timeout: float
    ) -> tuple[int, str | None]:
        url = self.url_template.format(
            player_id=player_id, season=urllib.parse.quote(season, safe="")
        )
        request = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None


@dataclass(frozen=True)
class LiveService:
    """Calls ``send(player_id, season, timeout) -> (status, body)`` from ``workers`` parallel tasks.

    Tasks start one interval apart and spend at least ``workers`` intervals per player, so their combined rate stays
    within the policy's limit while slow requests overlap. Calls are journaled in chunks of about ``chunk_players``
    players. Players already in the journal are skipped, so a failed task or interrupted run loses at most one chunk.
    """

    send: Callable[[int, str, float], tuple[int, str | None]]
    workers: int = 4
    chunk_players: int = 200
    sleep: Callable[[float], None] = time.sleep

    def call(
        self, player_ids: DataFrame, season: str, policy: FetchPolicy, journal_path: str
    ) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            self.sleep(TaskContext.get().partitionId() * policy.player_interval)
            for batch in batches:
                for player_id in batch["player_id"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        self.fetch_player(player_id, season, policy), _LIVE_CALL_SCHEMA
                    )

        spark = player_ids.sparkSession
        schema = from_arrow_schema(_LIVE_CALL_SCHEMA)
        spark.createDataFrame(_LIVE_CALL_SCHEMA.empty_table()).write.mode(
            "ignore"
        ).parquet(journal_path)
        pending = player_ids.join(
            spark.read.schema(schema).parquet(journal_path), "player_id", "left_anti"
        )
        num_chunks = -(-pending.count() // self.chunk_players)
        for chunk_index in range(num_chunks):
            chunk = pending.filter(
                pmod(xxhash64("player_id"), num_chunks) == chunk_index
            )
            chunk.repartition(self.workers, "player_id").mapInArrow(
                fetch_partition, schema
            ).write.mode("append").parquet(journal_path)
        # At most one call per player is accepted, so the player id can serve as the request id.
        return (
            spark.read.schema(schema)
            .parquet(journal_path)
            .withColumn("request_id", col("player_id"))
        )

    def fetch_player(
        self, player_id: int, season: str, policy: FetchPolicy
    ) -> list[dict]:
        """Fetch one player with retries, stopping at the first valid response, and return a record per attempt."""
        next_fetch_time = time.monotonic() + self.workers * policy.player_interval
        calls = []
        for attempt in range(1, policy.attempts + 1):
            if attempt > 1:
                self.sleep(policy.retry_wait)
            start_time = time.monotonic()
            try:
                status, body = self.send(player_id, season, policy.timeout)
            except Exception as error:
                status, body = None, repr(error)
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            calls.append(
                dict(
                    zip(
                        _LIVE_CALL_SCHEMA.names,
                        (player_id, attempt, status, elapsed_ms, body),
                    )
                )
            )
            if (
                status == 200
                and elapsed_ms <= 1000 * policy.timeout
                and first_result_set(body)
            ):
                break
        self.sleep(max(0.0, next_fetch_time - time.monotonic()))
        return calls
