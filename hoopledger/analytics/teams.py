"""Team-level results, aggregated from player box scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from hoopledger.analytics.metrics import (
    DEFAULT_RULE,
    HEADLINE_STATS,
    FormRule,
    classify_form_from_games,
)
from hoopledger.functions.ordering import game_order
from hoopledger.functions.text import opponent_code
from hoopledger.ingest.box_scores import backfilled_rows
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.operators.timeline import Timeline
from hoopledger.sources.scratch import materialize


def team_games(logs: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per game and team, with its earliest date, ``result`` and any extra ``aggregates``.

    ``result`` is ``W`` or ``L`` if the team's rows contain that value and never the other, otherwise null.
    """
    is_win = expr("CASE win_loss WHEN 'W' THEN true WHEN 'L' THEN false END")
    result = when(bool_and(is_win), "W").when(~bool_or(is_win), "L")
    return (
        logs.filter("team_id IS NOT NULL")
        .groupBy("game_id", "team_id")
        .agg(F.min("game_date").alias("game_date"), result.alias("result"), *aggregates)
    )


def decided_games(team_results: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the games in ``team_games`` output that have exactly two teams, one ``winner`` and one ``loser``."""
    return (
        team_results.groupBy("game_id")
        .agg(
            F.min("game_date").alias("game_date"),
            expr("max(team_id) FILTER (WHERE result = 'W') AS winner"),
            expr("max(team_id) FILTER (WHERE result = 'L') AS loser"),
            count("*").alias("teams"),
            *aggregates,
        )
        .filter("teams = 2 AND winner IS NOT NULL AND loser IS NOT NULL")
        .drop("teams")
    )


def head_to_head(logs: DataFrame) -> DataFrame:
    """Count each team's ``wins`` and ``losses`` per opponent. The counts sum to its record in ``team_standings``.

    Each team's ``result`` is counted regardless of its opponent's; null results are excluded. The opponent is
    null for games that do not have exactly two teams.
    """
    team_results = _with_opponents(materialize(team_games(logs))).filter(
        "result IS NOT NULL"
    )
    return team_results.groupBy("team_id", "opponent_id").agg(
        expr("count_if(result = 'W') AS wins"), expr("count_if(result = 'L') AS losses")
    )


def team_game_totals(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one box score per team and game, with the opponent if known. Missing team ids are backfilled first."""
    return _with_opponents(materialize(_team_box_scores(logs, teams))).select(
        "game_id",
        "team_id",
        "game_date",
        "opponent_id",
        "result",
        "players",
        *HEADLINE_STATS,
    )


def team_form(
    logs: DataFrame, teams: DataFrame, rule: FormRule = DEFAULT_RULE
) -> DataFrame:
    """Classify each team as hot, cold or normal by points per game, using the same z-score test as for players."""
    scores = materialize(
        _team_box_scores(logs, teams).select(
            "team_id", "game_id", "game_date", "points"
        )
    )
    return classify_form_from_games(scores, rule, key="team_id")


def team_standings(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's record, wins in the last ten games and current streak (negative for a losing streak)."""
    decided = team_games(logs).filter("result IS NOT NULL")
    results = materialize(
        decided.selectExpr("team_id", "game_id", "game_date", "result = 'W' AS won")
    )
    timeline = Timeline.of(results, ["team_id"], game_order(), before=9)
    games = (
        timeline.with_running_totals({"game_no": lit(1)})
        .with_columns({"last10_wins": count_if("won").over(timeline.trailing(10))})
        .rows()
    )
    # The current streak is the game number of the latest win minus that of the latest loss.
    records = games.groupBy("team_id").agg(
        count_if("won").alias("wins"),
        count_if(~col("won")).alias("losses"),
        max_by("last10_wins", "game_no").cast("int").alias("last10_wins"),
        expr("int(max(if(won, game_no, 0)) - max(if(won, 0, game_no))) AS streak"),
    )
    return records.join(teams, "team_id").selectExpr(
        "team_id",
        "full_name AS team",
        "wins",
        "losses",
        "wins / (wins + losses) AS win_pct",
        "last10_wins",
        "streak",
    )


def team_leaders(
    logs: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    min_games: int = 10,
    k: int = 3,
) -> DataFrame:
    """Return each team's top ``k`` players by per-game average for each headline statistic."""
    player_stats = logs.groupBy("team_id", "player_id").agg(
        *(
            struct(count(stat).alias("games"), avg(stat).alias("average")).alias(stat)
            for stat in HEADLINE_STATS
        )
    )
    qualified = player_stats.filter(
        greatest(*(f"{stat}.games" for stat in HEADLINE_STATS)) >= min_games
    )
    player_names = players.select("player_id", "full_name")
    candidates = (
        lookup_join(
            qualified,
            player_names,
            "player_id",
            "inner",
            spread_by=["team_id"],
            skewed_like=logs,
        )
        .unpivot(
            ["team_id", "player_id", "full_name"],
            list(HEADLINE_STATS),
            "stat",
            "record",
        )
        .filter(col("record.games") >= min_games)
    )
    top_players = top_n_per_key(
        candidates, ["team_id", "stat"], [desc("record.average"), "player_id"], k
    )
    leaders = top_players.join(teams.select("team_id"), "team_id")
    return leaders.select(
        "team_id", "stat", "place", "player_id", "full_name", "record.*"
    )


def opponent_allowed(logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Return opposing players' per-game averages against each team. Abbreviations are joined after aggregation."""
    opponent_stats = logs.groupBy(opponent_code("matchup").alias("abbreviation")).agg(
        count_distinct("game_id").alias("games"),
        count("*").alias("player_games"),
        *(
            avg(stat).alias(f"{prefix}_allowed")
            for stat, prefix in HEADLINE_STATS.items()
        ),
    )
    team_lookup = teams.groupBy("abbreviation").agg(
        F.min("team_id").alias("team_id"), min_by("full_name", "team_id").alias("team")
    )
    return team_lookup.join(opponent_stats, "abbreviation").drop("abbreviation")


def team_month_rollup(logs: DataFrame) -> DataFrame:
    """Aggregate players, games and points by team and month, with team and month subtotals and a grand total.

    The two distinct counts are cubed separately, each from its own pre-aggregate. With a single cube, Spark would
    expand every box score into twelve rows.
    """
    group_cols = ["team_id", "month_start"]
    dated_logs = logs.filter(
        "team_id IS NOT NULL AND game_date IS NOT NULL"
    ).withColumn("month_start", trunc("game_date", "month"))
    player_cube = (
        dated_logs.groupBy(*group_cols, "player_id")
        .agg(F.sum("points").alias("points"), count("points").alias("scored"))
        .cube(*group_cols)
        .agg(
            count_distinct("player_id").alias("players"),
            F.sum("points").alias("total_points"),
            try_divide(F.sum("points"), F.sum("scored")).alias("pts_avg"),
        )
    )
    game_cube = (
        dated_logs.select(*group_cols, "game_id")
        .distinct()
        .cube(*group_cols)
        .agg(count_distinct("game_id").alias("games"))
    )
    grain = (
        when(isnotnull("team_id") & isnotnull("month_start"), "team_month")
        .when(isnotnull("team_id"), "team")
        .when(isnotnull("month_start"), "month")
        .otherwise("all")
    )
    return (
        player_cube.unionByName(game_cube, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("players", "games", "total_points", "pts_avg")
            )
        )
        .select(grain.alias("grain"), "*")
    )


def _team_box_scores(logs: DataFrame, teams: DataFrame) -> DataFrame:
    player_games = logs.filter("team_id IS NOT NULL").unionByName(
        backfilled_rows(logs, teams)
    )
    return team_games(
        player_games,
        count("*").alias("players"),
        *(F.sum(stat).alias(stat) for stat in HEADLINE_STATS),
    )


def _with_opponents(team_results: DataFrame) -> DataFrame:
    opponents = (
        team_results.groupBy("game_id")
        .agg(
            F.min("team_id").alias("low"),
            F.max("team_id").alias("high"),
            count("*").alias("teams"),
        )
        .filter("teams = 2")
        .selectExpr(
            "game_id", "stack(2, low, high, high, low) AS (team_id, opponent_id)"
        )
    )
    return team_results.join(opponents, ["game_id", "team_id"], "left")
