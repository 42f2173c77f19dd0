"""Data-quality reports on stored and incoming data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from hoopledger.functions.packing import pack_columns, unpack_columns
from hoopledger.functions.text import own_code
from hoopledger.ingest.box_scores import nullify_nan_minutes
from hoopledger.operators import constraints
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.sieve import apply_bloom_filter
from hoopledger.schemas import (
    UPDATABLE_COLUMNS,
    COUNT_COLUMNS,
    GAME_LOGS,
    RAW_GAME_LOGS,
    RAW_PLAYERS,
    RAW_TEAMS,
)
from hoopledger.sources.scratch import materialize_with_metrics

# Each predicate is true for an invalid box score. NaN is never less than zero in Spark.
BOX_SCORE_RULES = {
    "negative": " OR ".join(
        f"{name} < 0" for name in ("minutes", *COUNT_COLUMNS) if name != "plus_minus"
    ),
    "made_over_attempted": " OR ".join(
        f"{shot_type}_made > {shot_type}_att"
        for shot_type in ("field_goals", "three_pointers", "free_throws")
    ),
    "threes_over_field_goals": "three_pointers_made > field_goals_made OR three_pointers_att > field_goals_att",
    "points_mismatch": "points != 2L * field_goals_made + three_pointers_made + free_throws_made",
}


def key_violations(
    raw_teams: DataFrame, raw_players: DataFrame, raw_logs: DataFrame, logs: DataFrame
) -> DataFrame:
    """Report null and duplicate keys in the raw tables, and players with multiple stored games on one date."""

    def check_keys(
        table_name: str, df: DataFrame, id_column: str, detail_column: str | None = None
    ) -> DataFrame:
        key = [id_column, detail_column] if detail_column else [id_column]
        return constraints.find_key_violations(df, key).selectExpr(
            f"'{table_name}' AS table_name",
            f"{id_column} AS id",
            f"CAST({detail_column or 'NULL'} AS string) AS detail",
            "problem",
            "row_count",
        )

    return (
        check_keys(RAW_TEAMS.name, raw_teams, "id")
        .union(check_keys(RAW_PLAYERS.name, raw_players, "id"))
        .union(check_keys(RAW_GAME_LOGS.name, raw_logs, "player_id", "game_id"))
        .union(check_keys(GAME_LOGS.name, logs, "player_id", "game_date"))
    )


def length_violations(
    raw_teams: DataFrame, raw_players: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Report incoming strings that exceed the target column's maximum length."""
    violations = [
        constraints.find_length_violations(df, table.key[0], table.max_chars).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, df in (
            (RAW_TEAMS, raw_teams),
            (RAW_PLAYERS, raw_players),
            (RAW_GAME_LOGS, raw_logs),
        )
    ]
    return reduce(DataFrame.union, violations)


def orphan_rows(
    logs: DataFrame, raw_logs: DataFrame, raw_players: DataFrame, raw_teams: DataFrame
) -> DataFrame:
    """Report player and team ids in stored and landed box scores that are missing from the current source lists."""
    orphans = [
        constraints.find_orphan_keys(
            df, reference_df.selectExpr(f"id AS {key}"), key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS column_name",
            f"{key} AS missing_id",
            "row_count",
        )
        for table, df in ((GAME_LOGS, logs), (RAW_GAME_LOGS, raw_logs))
        for key, reference_df in (("player_id", raw_players), ("team_id", raw_teams))
    ]
    return reduce(DataFrame.union, orphans)


def correction_audit(logs: DataFrame, landed: DataFrame) -> DataFrame:
    """Report stored statistics that differ from the latest accepted landed row, and whether a merge updates them."""
    stat_columns = ("minutes", *COUNT_COLUMNS)
    statistics = struct(*stat_columns)
    latest = landed.groupBy(*GAME_LOGS.key).agg(
        max_by(statistics, "seq").alias("landed"), F.max("seq").alias("seq")
    )
    stored = nullify_nan_minutes(logs).select(
        *GAME_LOGS.key, statistics.alias("stored")
    )
    stack_args = ", ".join(
        f"'{name}', double(stored.{name}), double(landed.{name})"
        for name in stat_columns
    )
    unpivot_expr = f"stack({len(stat_columns)}, {stack_args}) AS (column_name, stored_value, landed_value)"
    return (
        stored.join(latest, list(GAME_LOGS.key))
        .filter("stored != landed")
        .selectExpr(*GAME_LOGS.key, unpivot_expr, "seq")
        .filter("stored_value IS DISTINCT FROM landed_value")
        .withColumn("applied", col("column_name").isin(*UPDATABLE_COLUMNS))
    )


def rebuild_loss_audit(
    logs: DataFrame, new_players: DataFrame, responses: DataFrame
) -> DataFrame:
    """Report players whose stored games a rebuild from ``responses`` would drop, and why none are fetched."""
    history = logs.groupBy("player_id").agg(
        count("*").alias("stored_rows"), F.max("game_date").alias("last_game_date")
    )
    fetch_status = new_players.join(responses, "player_id", "left").selectExpr(
        "player_id", "if(is_active, outcome, 'inactive') AS reason"
    )
    return (
        history.join(fetch_status, "player_id", "left")
        .selectExpr(
            "player_id",
            "coalesce(reason, 'unlisted') AS reason",
            "stored_rows",
            "last_game_date",
        )
        .filter("reason != 'fetched'")
    )


def team_code_audit(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Report matchup codes that are unreliable for backfilling team ids, with the ``problem`` and affected row count.

    For rows without an id, the code may be ``unknown`` (the id stays null) or ``shared`` by several teams (the id is
    ambiguous). It is ``contradicted`` when a row's existing id belongs to a team with a different code.
    """
    log_codes = logs.select(own_code("matchup").alias("code"), "team_id")
    code_counts = log_codes.groupBy("code", "team_id").agg(
        count("*").alias("row_count")
    )
    teams_per_code = teams.groupBy(col("abbreviation").alias("code")).agg(
        count("*").alias("holders")
    )
    unresolved = (
        code_counts.filter("team_id IS NULL")
        .join(teams_per_code, "code", "left")
        .filter("holders IS DISTINCT FROM 1")
        .selectExpr(
            "code", "if(holders IS NULL, 'unknown', 'shared') AS problem", "row_count"
        )
    )
    team_lookup = teams.select("team_id", "abbreviation")
    mismatched = (
        lookup_join(
            code_counts,
            team_lookup,
            "team_id",
            "inner",
            spread_by=["code"],
            skewed_like=log_codes,
        )
        .filter("code != abbreviation")
        .groupBy("code", lit("contradicted"))
        .sum("row_count")
    )
    return unresolved.union(mismatched)


def box_score_checks(logs: DataFrame) -> DataFrame:
    """Return one row per box score and violated rule in ``BOX_SCORE_RULES``."""
    invalid_logs = logs.filter(" OR ".join(BOX_SCORE_RULES.values()))
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in BOX_SCORE_RULES.items()
    )
    return invalid_logs.selectExpr(
        *GAME_LOGS.key, f"explode(array({rule_exprs})) AS rule"
    ).filter("rule IS NOT NULL")


def reconciliation(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Report rows that differ between two box-score tables, limited to the players in ``source``.

    ``finding`` is ``missing`` or ``surplus`` relative to ``stored``, or ``differs``, with the mismatches listed in
    ``differing_columns``. ``merge_repairs`` indicates whether upserting the source row would resolve the difference.
    Comparisons are null-safe and treat NaN as null. Each table is shuffled once, with its count columns packed.
    """
    key = list(GAME_LOGS.key)
    value_columns = [name for name in GAME_LOGS.columns if name not in key]
    non_count_columns = [name for name in value_columns if name not in COUNT_COLUMNS]
    players, metrics = materialize_with_metrics(source.select("player_id").distinct())
    candidates = apply_bloom_filter(stored, players, metrics["rows"])
    stored_packed, source_packed = (
        nullify_nan_minutes(df).select(
            *key, struct(*non_count_columns, *pack_columns(COUNT_COLUMNS)).alias(name)
        )
        for df, name in ((candidates, "ours"), (source, "theirs"))
    )
    diff_exprs = ", ".join(
        f"if(ours.{name} <=> theirs.{name}, NULL, '{name}')" for name in value_columns
    )
    immutable_columns_match = " AND ".join(
        f"ours.{name} <=> theirs.{name}"
        for name in value_columns
        if name not in UPDATABLE_COLUMNS
    )
    finding = "CASE WHEN ours IS NULL THEN 'missing' WHEN theirs IS NULL THEN 'surplus' ELSE 'differs' END"
    mismatches = stored_packed.join(source_packed, key, "full").filter(
        "ours IS DISTINCT FROM theirs"
    )
    player_lookup = players.withColumn("listed", lit(True))
    all_keys = candidates.select(*key).union(source.select(*key))
    in_scope = lookup_join(
        mismatches,
        player_lookup,
        "player_id",
        "left",
        spread_by=["game_id"],
        skewed_like=all_keys,
    )
    in_scope = in_scope.filter("listed OR theirs IS NOT NULL")
    unpacked = {
        side: struct(
            *(f"{side}.{name}" for name in non_count_columns),
            *unpack_columns(side, COUNT_COLUMNS),
        )
        for side in ("ours", "theirs")
    }
    return in_scope.withColumns({"finding": expr(finding), **unpacked}).selectExpr(
        *key,
        "finding",
        f"if(finding = 'differs', concat_ws(',', {diff_exprs}), NULL) AS differing_columns",
        f"finding = 'missing' OR finding = 'differs' AND {immutable_columns_match} AS merge_repairs",
    )
