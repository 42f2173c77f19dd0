"""Summarize a run's rejected records so that upstream changes are visible immediately."""

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hoopledger.ingest.answers import (
    FETCHED_RESPONSES,
    REJECTED_RESPONSES,
    REJECTED_ENTRIES,
)
from hoopledger.ingest.lists import REJECTED_RECORDS
from hoopledger.schemas import PLAYERS, TEAMS
from hoopledger.sources.files import create_report_df
from hoopledger.sources.store import Snapshot

REASONS = {
    "teams": ("null_key", "conflict", "too_long"),
    "players": ("null_key", "conflict", "too_long"),
    "answers": ("failed", "missing_columns"),
    "entries": ("bad_shape", "bad_date", "bad_cell"),
    "game_logs": ("null_key", "too_long", "unknown_player", "unknown_team"),
}


def summary(snapshot: Snapshot) -> DataFrame:
    """Return rejection counts by stage and reason for the latest dimension load and API fetch.

    ``refused`` is the number of rejected records and ``examined`` is the stage's total input. Identical dimension
    records count once, while duplicate response entries each count. A record counts under its first reason only.
    """

    def tag_with_stage(
        stage: str, df: DataFrame, reason_expr: str, input_count_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{stage}' AS stage",
            f"string({reason_expr}) AS reason",
            f"{input_count_expr} AS examined",
        )

    responses_df = snapshot.read(FETCHED_RESPONSES)
    rejected_responses_df = snapshot.read(REJECTED_RESPONSES)
    stage_dfs = [
        tag_with_stage("answers", responses_df, "outcome", "1"),
        tag_with_stage("answers", rejected_responses_df, "'missing_columns'", "0"),
        tag_with_stage(
            "entries",
            responses_df.join(rejected_responses_df, "player_id", "left_anti"),
            "NULL",
            "row_count",
        ),
        tag_with_stage("entries", snapshot.read(REJECTED_ENTRIES), "reason", "0"),
    ]
    for table in (TEAMS, PLAYERS):
        rejected_df = snapshot.read(REJECTED_RECORDS[table.name]).distinct()
        stage_dfs.append(
            tag_with_stage(
                table.name,
                rejected_df,
                "if(reason = 'conflicting_records', 'conflict', reason)",
                "1",
            )
        )
        stage_dfs.append(tag_with_stage(table.name, snapshot.read(table), "NULL", "1"))

    rejected_counts = Counter()
    input_counts = Counter()
    totals_df = (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("stage", "reason")
        .agg(count("*"), F.sum("examined"))
    )
    for stage, reason, record_count, input_count in totals_df.collect():
        input_counts[stage] += input_count
        # Entries that parsed but failed validation share a quarantine table with those that failed to parse.
        rejected_counts[
            (
                "game_logs"
                if stage == "entries" and reason in REASONS["game_logs"]
                else stage
            ),
            reason,
        ] = record_count
    input_counts["game_logs"] = input_counts["entries"] - sum(
        rejected_counts["entries", reason] for reason in REASONS["entries"]
    )

    rows = (
        (stage, reason, rejected_counts[stage, reason], input_counts[stage])
        for stage in REASONS
        for reason in REASONS[stage]
    )
    return create_report_df(
        snapshot.spark,
        rows,
        "stage string, reason string, refused bigint, examined bigint",
    )
