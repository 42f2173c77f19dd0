"""Cast landed box-score rows, validate them against the table's constraints and backfill team ids."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when
from pyspark.sql.types import StructField, StructType

from hoopledger.functions.columns import any_null
from hoopledger.functions.numbers import nan_to_null
from hoopledger.functions.text import own_code, parse_game_date, parse_number
from hoopledger.operators.constraints import flag_orphans, too_long
from hoopledger.operators.lookup import lookup_join
from hoopledger.schemas import (
    BOX_SCORE_FIELDS,
    GAME_LOGS,
    OPTIONAL_FIELDS,
    RAW_GAME_LOGS,
    Table,
)

REJECTED_GAME_LOGS = Table(
    "rejected_game_logs", {**RAW_GAME_LOGS.types, "reason": "string"}, key=("seq",)
)

_MANDATORY = [
    "seq",
    *(f.landed for f in BOX_SCORE_FIELDS if f.name not in OPTIONAL_FIELDS),
]

# Values returned for a required column that is missing from a file. They lie outside the normal value range, so
# Parquet footer statistics let Spark skip complete files without reading their rows.
_SENTINEL_DEFAULTS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "string": "'\U0010ffff'",
}


def require_columns(columns: Sequence[str], source: str = "Landed box scores") -> None:
    """Raise a ``ValueError`` listing any required landed columns missing from ``columns``."""
    if missing := [name for name in _MANDATORY if name not in columns]:
        raise ValueError(f"{source} lack the columns: {', '.join(missing)}")


def schema_with_sentinels() -> StructType:
    """Return the landed-file schema with sentinel defaults on required columns, for ``require_file_columns``."""

    def with_default(field: StructField) -> StructField:
        metadata = (
            {"EXISTS_DEFAULT": _SENTINEL_DEFAULTS[field.dataType.simpleString()]}
            if field.name in _MANDATORY
            else {}
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(list(map(with_default, StructType.fromDDL(RAW_GAME_LOGS.ddl))))


def require_file_columns(df: DataFrame) -> None:
    """Check the required columns of every ``file`` in a DataFrame read with ``schema_with_sentinels``.

    An explicit schema alone would read a missing column as nulls, which would then overwrite stored values. The
    executors scan all files for sentinels, and the footer is read here only for files that contain one.
    """
    has_sentinel = " OR ".join(
        f"`{name}` = {_SENTINEL_DEFAULTS[RAW_GAME_LOGS.types[name]]}"
        for name in _MANDATORY
    )
    for (file,) in df.filter(has_sentinel).select("file").distinct().toLocalIterator():
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(file))
        require_columns(
            df.sparkSession.read.parquet(escaped_path).columns,
            f"The box scores in {file}",
        )


def read_landed(
    spark: SparkSession, path: str, since: Column | None = None
) -> DataFrame:
    """Read landed Parquet files, optionally only those modified at or after ``since``.

    Raises ``ValueError`` if a file is missing a required column.
    """

    def read(schema: StructType | str) -> DataFrame:
        df = spark.read.schema(schema).parquet(path)
        return (
            df
            if since is None
            else df.filter(col("_metadata.file_modification_time") >= since)
        )

    require_file_columns(
        read(schema_with_sentinels()).selectExpr("*", "_metadata.file_path AS file")
    )
    return read(RAW_GAME_LOGS.ddl)


def normalize(raw: DataFrame) -> DataFrame:
    """Return each row with ``seq``, ``fetched_at``, the twenty typed columns and the original as struct ``landed``.

    An unparseable date sets ``reason`` to ``bad_date``; unparseable minutes just become null.
    Split the result with ``accepted_rows`` and ``rejected_rows``.
    """
    require_columns(raw.columns)
    input_columns = set(raw.columns)
    cast_exprs = ", ".join(
        f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype}) AS `{name}`"
        for name, dtype in RAW_GAME_LOGS.types.items()
    )
    rename_exprs = (f"landed.`{f.landed}` AS {f.name}" for f in BOX_SCORE_FIELDS)
    return (
        raw.selectExpr(f"struct({cast_exprs}) AS landed")
        .selectExpr("landed.seq", "landed.fetched_at", *rename_exprs, "landed")
        .withColumns(
            {
                "game_date": parse_game_date(col("game_date")),
                "minutes": parse_number(col("minutes")),
            }
        )
        .withColumn("reason", when(isnull("game_date"), "bad_date"))
    )


def validate_rows(
    df: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    row_id: Sequence[str] = ("seq",),
) -> DataFrame:
    """Validate typed rows against the box-score table's constraints, updating ``reason`` to the first failed check."""
    flagged = flag_orphans(df, players, "player_id", "_unknown_player", row_id)
    flagged = flag_orphans(flagged, teams, "team_id", "_unknown_team", row_id, ids=df)
    reason = (
        when(col("reason") != "bad_date", col("reason"))
        .when(any_null(GAME_LOGS.key), "null_key")
        .when(isnull("game_date"), "bad_date")
        .when(too_long(GAME_LOGS.max_chars), "too_long")
        .when(col("_unknown_player"), "unknown_player")
        .when(col("_unknown_team"), "unknown_team")
    )
    return flagged.withColumn("reason", reason).drop("_unknown_player", "_unknown_team")


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the typed rows that have no rejection ``reason``."""
    return df.filter("reason IS NULL").drop("reason", "landed")


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original landed values and ``reason``."""
    return df.filter("reason IS NOT NULL").select("landed.*", "reason")


def nullify_nan_minutes(logs: DataFrame) -> DataFrame:
    """Replace NaN minutes with null, to match rows loaded by this pipeline."""
    return logs.withColumn("minutes", nan_to_null("minutes"))


def team_codes(teams: DataFrame, id_column: str) -> DataFrame:
    """Map each matchup ``code`` to a team id, using the lowest id when several teams share a code."""
    return teams.groupBy(col("abbreviation").alias("code")).agg(
        F.min("team_id").alias(id_column)
    )


def fill_team_ids(
    logs: DataFrame, teams: DataFrame, sampled: DataFrame | None = None
) -> DataFrame:
    """Backfill a null ``team_id`` from the first code in the matchup, and flag the updated rows as ``backfilled``.

    ``sampled`` is a cheaper DataFrame with similar matchups, used to detect skewed codes.
    """
    code = when(isnull("team_id"), own_code("matchup")).alias("code")
    skew_sample = None if sampled is None else sampled.select(code)
    joined = lookup_join(
        logs.select("*", code),
        team_codes(teams, "_found"),
        "code",
        "left",
        spread_by=GAME_LOGS.key,
        skewed_like=skew_sample,
    )
    filled = joined.withColumns(
        {"team_id": coalesce("team_id", "_found"), "backfilled": isnotnull("_found")}
    )
    return filled.drop("code", "_found")


def backfilled_rows(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Return only the rows ``fill_team_ids`` updates. Rows with an id are filtered at the scan and never joined."""
    return (
        fill_team_ids(logs.filter("team_id IS NULL"), teams)
        .filter("backfilled")
        .drop("backfilled")
    )
