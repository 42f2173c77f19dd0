"""Validate, deduplicate and compare the source's team and player lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from hoopledger.operators.constraints import too_long
from hoopledger.operators.lookup import lookup_join
from hoopledger.schemas import PLAYERS, TEAMS, Table

REJECTED_RECORDS = {
    table.name: Table(f"rejected_{table.name}", {**table.types, "reason": "string"})
    for table in (TEAMS, PLAYERS)
}


def accepted_records(raw: DataFrame, table: Table) -> DataFrame:
    """Return one ``table`` row per non-null id whose records are identical and within the length limits."""
    return (
        _validate_records(_select_table_columns(raw, table), table)
        .filter("reason IS NULL")
        .select(*table.columns)
    )


def rejected_records(raw: DataFrame, table: Table) -> DataFrame:
    """Return every invalid record with its ``reason``: ``null_key``, ``conflicting_records`` or ``too_long``."""
    (key,) = table.key
    records = _select_table_columns(raw, table)
    rejected_keys = (
        _validate_records(records, table)
        .filter("reason IS NOT NULL")
        .select(key, "reason")
    )
    null_key_records = records.filter(isnull(key)).withColumn("reason", lit("null_key"))
    return lookup_join(
        records, rejected_keys, key, "inner", spread_by=table.columns
    ).unionByName(null_key_records)


def count_constraint_violations(raw: DataFrame, table: Table) -> int:
    """Count the records that would violate database constraints: rejected records plus exact duplicates."""
    violations = _validate_records(_select_table_columns(raw, table), table).filter(
        "reason IS NOT NULL OR copies > 1"
    )
    return violations.agg(F.sum("copies")).first()[0] or 0


def active_player_ids(players: DataFrame) -> DataFrame:
    """Return the ids of active players, whose games are fetched."""
    return players.filter("is_active").select("player_id")


def player_list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the players ``added``, ``removed`` or ``changed`` between two lists, with old and new values."""
    before = old.selectExpr("player_id", "struct(full_name, is_active) AS old")
    after = new.selectExpr("player_id", "struct(full_name, is_active) AS new")
    return (
        before.join(after, "player_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "player_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.full_name AS old_name",
            "new.full_name AS new_name",
            "old.is_active AS old_active",
            "new.is_active AS new_active",
        )
    )


def _select_table_columns(raw: DataFrame, table: Table) -> DataFrame:
    return raw.withColumnRenamed("id", table.key[0]).select(*table.columns)


def _validate_records(records: DataFrame, table: Table) -> DataFrame:
    """Return one validated row per id. Comparing min and max detects conflicts without collecting the records."""
    (key,) = table.key
    record = struct(*(name for name in table.columns if name != key))
    per_id = records.groupBy(key).agg(
        F.min(record).alias("least"),
        F.max(record).alias("greatest"),
        count("*").alias("copies"),
    )
    reason = (
        when(isnull(key), "null_key")
        .when(col("conflicting"), "conflicting_records")
        .when(too_long(table.max_chars), "too_long")
    )
    return per_id.selectExpr(
        key, "least.*", "least != greatest AS conflicting", "copies"
    ).withColumn("reason", reason)
