"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import duckdb
from pyspark.sql import DataFrame, SparkSession

from hoopledger.operators.skew import MIN_SLICE_ROWS_SETTING
from hoopledger.schemas import (
    API_RESPONSES,
    GAME_LOGS,
    PLAYERS,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
    TEAMS,
    Table,
)
from hoopledger.session import settings
from hoopledger.sources.files import create_report_df, table_path

INPUT_TABLES = (
    TEAMS,
    PLAYERS,
    GAME_LOGS,
    RAW_TEAMS,
    RAW_PLAYERS,
    RAW_GAME_LOGS,
    API_RESPONSES,
)
OPENING_DAY = datetime.date(2024, 10, 22)

# Force large-table code paths on small inputs: disable automatic broadcast joins and split hot keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_SLICE_ROWS_SETTING: 1,
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def day(offset: int) -> datetime.date:
    return OPENING_DAY + datetime.timedelta(days=offset)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema from dicts; omitted columns are null."""
    return create_report_df(
        spark, ([row.get(name) for name in table.columns] for row in rows), table.ddl
    )


def season(player_id: int, points: Sequence[int | None], **overrides) -> list[dict]:
    """Build a player's box scores with the given points, one game per day."""
    return [
        {
            "player_id": player_id,
            "game_id": f"{n:04d}",
            "game_date": day(n),
            "points": value,
            **overrides,
        }
        for n, value in enumerate(points)
    ]


def make_raw_game_log(seq: int, **overrides) -> dict:
    """Build a raw game log row from valid defaults and any ``overrides``."""
    fetched_at = datetime.datetime(2025, 3, 10, 9)
    return {
        "seq": seq,
        "fetched_at": fetched_at,
        "player_id": 1,
        "game_id": "01",
        "game_date": "MAR 09, 2025",
    } | overrides


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    plans = []
    start_ms = spark._jvm.System.currentTimeMillis()
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield plans
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_ms
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def stage_figures(spark: SparkSession, figure: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the Spark metric ``figure`` for each stage run in the block."""
    context = spark._jsc.sc()
    counts = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    counts.extend(
        getattr(context.statusStore().lastStageAttempt(stage), figure)()
        for stage in stages
    )


input_records_per_stage = partial(stage_figures, figure="inputRecords")
shuffle_records_per_stage = partial(stage_figures, figure="shuffleWriteRecords")


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection.sql(sql)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(_values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    expected = run_sql(sql, data_dir)
    types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall(), ordered)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)
