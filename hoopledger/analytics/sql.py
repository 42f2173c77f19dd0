"""Reference DuckDB SQL for the metrics and reports. The tests compare Spark job output against these queries."""

from hoopledger.ingest.sql import with_team_ids

GAME_ORDER = "ORDER BY game_date NULLS LAST, game_id"
LATEST_FIRST = "ORDER BY game_date DESC NULLS FIRST, game_id DESC"


def _rounded(value: str, places: int = 3) -> str:
    return f"(round_even(({value})::DOUBLE * {10**places}, 0) / {10**places} + 0.0)"


def _rolling(stat: str, window_size: int) -> str:
    return _rounded(
        f"avg({stat}) OVER (PARTITION BY player_id {GAME_ORDER} ROWS {window_size - 1} PRECEDING)",
        2,
    )


def over(logs_sql: str, query: str) -> str:
    """Wrap ``query`` so that it reads the result of ``logs_sql`` in place of the ``game_logs`` table."""
    return f"WITH given AS ({logs_sql}) SELECT * FROM (WITH game_logs AS (FROM given) SELECT * FROM ({query}))"


ROLLING_STATS = f"""
SELECT player_id, game_id, game_date, points, rebounds, assists,
       {_rolling("points", 5)} AS pts_roll5,
       {_rolling("rebounds", 5)} AS reb_roll5,
       {_rolling("assists", 5)} AS ast_roll5,
       {_rolling("points", 10)} AS pts_roll10,
       {_rolling("rebounds", 10)} AS reb_roll10,
       {_rolling("assists", 10)} AS ast_roll10
FROM game_logs
"""

SEASON_SUMMARY = f"""
SELECT player_id, count(points)::INT AS games_played,
       {_rounded("avg(points)")} AS pts_avg,
       {_rounded("avg(rebounds)")} AS reb_avg,
       {_rounded("avg(assists)")} AS ast_avg,
       {_rounded("stddev_samp(points)")} AS pts_std,
       {_rounded("if(avg(points) > 0, stddev_samp(points) / avg(points), NULL)")} AS pts_consistency,
       {_rounded("avg(minutes) FILTER (NOT isnan(minutes))")} AS min_avg
FROM game_logs
GROUP BY player_id
"""

RECENT_FORM = f"""
SELECT player_id, game_id, game_date, {_rolling("points", 5)} AS pts_roll5
FROM game_logs
QUALIFY row_number() OVER (PARTITION BY player_id {LATEST_FIRST}) = 1
"""

FORM_HISTORY = f"""
WITH pasts AS (
    SELECT player_id, game_id, game_date, (count(points) OVER past)::INT AS games_played,
           {_rounded("avg(points) OVER past")} AS pts_avg,
           {_rolling("points", 5)} AS pts_recent5,
           {_rounded("stddev_samp(points) OVER past")} AS s
    FROM game_logs
    WINDOW past AS (PARTITION BY player_id {GAME_ORDER} ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCLUDE (s, z), {_rounded("z")} AS pts_zscore,
       CASE WHEN z >= 2 THEN 'hot' WHEN z <= -2 THEN 'cold' ELSE 'normal' END AS status
FROM (SELECT *, (pts_recent5 - pts_avg) / (nullif(s, 0) / sqrt(5)) AS z FROM pasts)
WHERE games_played >= 10
"""

PLAYER_OUTLIERS = f"""
SELECT * EXCLUDE (game_id, game_date)
FROM ({FORM_HISTORY})
QUALIFY row_number() OVER (PARTITION BY player_id {LATEST_FIRST}) = 1
"""

STATUS_COUNTS = f"""
SELECT count(*) AS players, count(*) FILTER (status = 'hot') AS hot, count(*) FILTER (status = 'cold') AS cold
FROM ({PLAYER_OUTLIERS})
"""

HOT_COLD_PLAYERS = f"""
SELECT player_id, full_name, pts_avg, pts_recent5, pts_zscore, status
FROM ({PLAYER_OUTLIERS}) JOIN players USING (player_id)
WHERE status IN ('hot', 'cold')
ORDER BY pts_zscore DESC, player_id
"""

LEADERBOARD = f"""
SELECT player_id, full_name, games_played, pts_avg, reb_avg, ast_avg, pts_consistency
FROM ({SEASON_SUMMARY}) JOIN players USING (player_id)
WHERE games_played >= 40
"""


def _top_ten(avg_col: str) -> str:
    return f"SELECT player_id, full_name, {avg_col} FROM ({LEADERBOARD}) ORDER BY 3 DESC NULLS LAST, 1 LIMIT 10"


TOP_SCORERS = _top_ten("pts_avg")
TOP_REBOUNDERS = _top_ten("reb_avg")
TOP_PLAYMAKERS = _top_ten("ast_avg")

MOST_CONSISTENT = f"""
SELECT player_id, full_name, pts_avg, pts_consistency
FROM ({LEADERBOARD})
WHERE pts_avg >= 15
ORDER BY pts_consistency, player_id
LIMIT 10
"""

_STAT_VALUES = "game_logs UNPIVOT (value FOR stat IN (points, rebounds, assists))"

STAT_RANKS = f"""
SELECT *, rank() OVER (PARTITION BY stat ORDER BY average DESC) AS place,
       cume_dist() OVER (PARTITION BY stat ORDER BY average) AS share_at_or_below
FROM (
    SELECT player_id, stat, {_rounded("avg(value)")} AS average
    FROM {_STAT_VALUES}
    WHERE player_id IN (SELECT player_id FROM game_logs GROUP BY player_id HAVING count(points) >= 40)
    GROUP BY player_id, stat
)
"""

LEADERBOARD_HISTORY = f"""
WITH standings AS (
    SELECT as_of_date, player_id, count(points)::INT AS games_played, {_rounded("avg(points)")} AS pts_avg
    FROM (SELECT DISTINCT game_date AS as_of_date FROM game_logs) JOIN game_logs ON game_date <= as_of_date
    GROUP BY as_of_date, player_id
    HAVING count(points) >= 40
)
SELECT as_of_date, (row_number() OVER (PARTITION BY as_of_date ORDER BY pts_avg DESC, player_id))::INT AS place,
       player_id, full_name, games_played, pts_avg
FROM standings JOIN players USING (player_id)
QUALIFY place <= 10
"""

PLAYER_LIST = """
SELECT player_id, full_name FROM players SEMI JOIN game_logs USING (player_id) ORDER BY full_name NULLS LAST, player_id
"""

RESOLVED_PLAYERS = f"""
SELECT full_name, min(player_id) AS player_id, count(*) AS namesakes
FROM ({PLAYER_LIST})
WHERE full_name IS NOT NULL
GROUP BY full_name
"""

PLAYER_TREND = f"""
SELECT player_id, game_id, game_date, points, pts_roll5, pts_roll10
FROM ({ROLLING_STATS}) SEMI JOIN ({PLAYER_LIST} LIMIT 1) USING (player_id)
{GAME_ORDER}
"""

TEAM_COMPARISON = """
SELECT team, players, sign(total) * ((20 * abs(total) + n) // (2 * n)) / 10 AS avg_pts_per_player_game,
       total::BIGINT AS total_points
FROM (
    SELECT full_name AS team, count(DISTINCT player_id) AS players, count(points) AS n, sum(points) AS total
    FROM game_logs JOIN teams USING (team_id)
    GROUP BY full_name
)
ORDER BY total_points DESC NULLS FIRST, team NULLS LAST
"""

FORM_SPELLS = f"""
WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY player_id {LATEST_FIRST}) AS from_end,
           from_end - row_number() OVER (PARTITION BY player_id, status {LATEST_FIRST}) AS spell
    FROM ({FORM_HISTORY})
)
SELECT player_id, first(game_id {GAME_ORDER}) AS first_game_id, status,
       first(game_date {GAME_ORDER}) AS first_date, last(game_date {GAME_ORDER}) AS last_date, count(*) AS games,
       if(status = 'hot', max(pts_zscore), min(pts_zscore)) AS peak_zscore, min(from_end) = 1 AS ongoing
FROM games
WHERE status != 'normal'
GROUP BY player_id, status, spell
"""

FORM_FOLLOW_UP = f"""
WITH futures AS (
    SELECT player_id, game_id, avg(points) OVER ahead AS next_form, count(*) OVER ahead AS next_games
    FROM game_logs
    WINDOW ahead AS (PARTITION BY player_id {GAME_ORDER} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
)
SELECT status, count(*) AS cases, avg(pts_avg) AS baseline_avg, avg(pts_recent5) AS recent_avg,
       avg(next_form) AS next_avg
FROM ({FORM_HISTORY}) JOIN futures USING (player_id, game_id)
WHERE next_games = 5 AND next_form IS NOT NULL
GROUP BY status
"""

MULTI_STAT_OUTLIERS = " UNION ALL ".join(
    f"""SELECT player_id, '{stat}' AS stat, games_played AS games, pts_avg AS season_avg, pts_recent5 AS recent5,
               pts_zscore AS zscore, status
        FROM ({over(f"SELECT player_id, game_id, game_date, {stat} AS points FROM game_logs", PLAYER_OUTLIERS)})"""
    for stat in ("points", "rebounds", "assists")
)


def _shooting_pct(shot_type: str) -> str:
    not_null = f"FILTER ({shot_type}_made IS NOT NULL AND {shot_type}_att IS NOT NULL)"
    return f"if(sum({shot_type}_att) {not_null} > 0, sum({shot_type}_made) {not_null} / sum({shot_type}_att) {not_null}, NULL)"


SHOOTING_EFFICIENCY = f"""
SELECT player_id, {_shooting_pct("field_goals")} AS fg_pct, {_shooting_pct("three_pointers")} AS three_pct,
       {_shooting_pct("free_throws")} AS ft_pct, 36 * sum(points) FILTER (timed) / sum(minutes) FILTER (timed) AS pts_per36
FROM (SELECT *, points IS NOT NULL AND isfinite(minutes) AND minutes > 0 AS timed FROM game_logs)
GROUP BY player_id
"""

PLAYER_SPLITS = f"""
WITH games AS (
    SELECT player_id, points, rebounds, assists,
           game_date - lag(game_date) OVER (PARTITION BY player_id {GAME_ORDER}) AS gap,
           CASE WHEN contains(matchup, ' vs. ') THEN 'home' WHEN contains(matchup, ' @ ') THEN 'away'
                ELSE 'unknown' END AS venue,
           CASE win_loss WHEN 'W' THEN 'win' WHEN 'L' THEN 'loss' ELSE 'unknown' END AS result,
           CASE WHEN gap IS NULL THEN 'unknown' WHEN gap IN (0, 1) THEN 'short' ELSE 'rested' END AS rest
    FROM game_logs
)
SELECT player_id, split_name, category, count(*) AS games,
       avg(points) AS pts_avg, avg(rebounds) AS reb_avg, avg(assists) AS ast_avg
FROM games UNPIVOT (category FOR split_name IN (venue, result, rest))
GROUP BY ALL
"""

PLAYER_STINTS = f"""
WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY player_id {GAME_ORDER}) AS game_no,
           game_no - row_number() OVER (PARTITION BY player_id, team_id {GAME_ORDER}) AS stint
    FROM game_logs
    WHERE team_id IS NOT NULL
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(game_no)) AS stint_no, team_id,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games, avg(points) AS pts_avg
FROM games
GROUP BY player_id, team_id, stint
"""

SEASON_HIGHS = """
SELECT player_id, points AS best_points, game_id AS best_game_id, game_date AS best_date,
       count(*) FILTER (doubles >= 2) OVER season AS double_doubles,
       count(*) FILTER (doubles >= 3) OVER season AS triple_doubles
FROM (SELECT *, len([n FOR n IN [points, rebounds, assists, steals, blocks] IF n >= 10]) AS doubles FROM game_logs)
WINDOW season AS (PARTITION BY player_id)
QUALIFY row_number() OVER (season ORDER BY points DESC NULLS LAST, game_date NULLS LAST, game_id) = 1
    AND points IS NOT NULL
"""

SCORING_TREND = """
SELECT player_id, count(*) AS games,
       if(min(day) < max(day), 30 * regr_slope(points, day), NULL) AS pts_per_30_days,
       if(min(day) < max(day), regr_intercept(points, day) + regr_slope(points, day) * max(day), NULL) AS fitted_latest
FROM (SELECT player_id, points, game_date - min(game_date) OVER (PARTITION BY player_id) AS day FROM game_logs)
WHERE points IS NOT NULL AND day IS NOT NULL
GROUP BY player_id
HAVING count(*) >= 10
"""

TEAMMATE_WITH_WITHOUT = """
WITH scored AS (
    SELECT team_id, game_id, player_id, points, count(*) OVER spell AS games, sum(points) OVER spell AS total
    FROM game_logs
    WHERE team_id IS NOT NULL AND points IS NOT NULL
    WINDOW spell AS (PARTITION BY team_id, player_id)
)
SELECT team_id, a.player_id, b.player_id AS teammate_id, count(*) AS games_with, avg(a.points) AS pts_with,
       a.games - count(*) AS games_without, (a.total - sum(a.points)) / nullif(games_without, 0) AS pts_without
FROM scored a JOIN scored b USING (team_id, game_id)
WHERE a.player_id != b.player_id
GROUP BY team_id, a.player_id, b.player_id, a.games, a.total
HAVING count(*) >= 10
"""

GAME_RESULT = """
CASE WHEN count(*) FILTER (win_loss = 'W') > 0 AND count(*) FILTER (win_loss = 'L') = 0 THEN 'W'
     WHEN count(*) FILTER (win_loss = 'L') > 0 AND count(*) FILTER (win_loss = 'W') = 0 THEN 'L' END
"""

TEAM_GAME_TOTALS = f"""
SELECT game_id, team_id, min(game_date) AS game_date,
       if(count(*) OVER game = 2, sum(team_id) OVER game - team_id, NULL)::BIGINT AS opponent_id,
       {GAME_RESULT} AS result, count(*) AS players,
       sum(points)::BIGINT AS points, sum(rebounds)::BIGINT AS rebounds, sum(assists)::BIGINT AS assists
FROM ({with_team_ids("SELECT * FROM game_logs")})
WHERE team_id IS NOT NULL
GROUP BY game_id, team_id
WINDOW game AS (PARTITION BY game_id)
"""

TEAM_FORM = f"""
SELECT * RENAME (player_id AS team_id)
FROM ({over(f"SELECT team_id AS player_id, * FROM ({TEAM_GAME_TOTALS})", PLAYER_OUTLIERS)})
"""

_TEAM_RESULTS = f"""
SELECT game_id, team_id, min(game_date) AS game_date, {GAME_RESULT} AS result
FROM game_logs
WHERE team_id IS NOT NULL
GROUP BY game_id, team_id
"""

DECIDED_GAMES = f"""
WITH sides AS (SELECT * FROM ({_TEAM_RESULTS}) QUALIFY count(*) OVER (PARTITION BY game_id) = 2)
SELECT game_id, least(w.game_date, l.game_date) AS game_date, w.team_id AS winner, l.team_id AS loser
FROM sides w JOIN sides l USING (game_id)
WHERE w.result = 'W' AND l.result = 'L'
"""

HEAD_TO_HEAD = f"""
SELECT team_id, opponent_id, count(*) FILTER (result = 'W') AS wins, count(*) FILTER (result = 'L') AS losses
FROM (
    SELECT *, if(count(*) OVER others = 1, min(team_id) OVER others, NULL) AS opponent_id FROM ({_TEAM_RESULTS})
    WINDOW others AS (PARTITION BY game_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE result IS NOT NULL
GROUP BY team_id, opponent_id
"""

TEAM_STANDINGS = f"""
WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY team_id {LATEST_FIRST}) AS from_end,
           from_end = row_number() OVER (PARTITION BY team_id, result {LATEST_FIRST}) AS in_streak
    FROM ({_TEAM_RESULTS})
    WHERE result IS NOT NULL
)
SELECT team_id, full_name AS team, count(*) FILTER (result = 'W') AS wins, count(*) FILTER (result = 'L') AS losses,
       wins / count(*) AS win_pct, (count(*) FILTER (result = 'W' AND from_end <= 10))::INT AS last10_wins,
       (sum(if(result = 'W', 1, -1)) FILTER (in_streak))::INT AS streak
FROM games JOIN teams USING (team_id)
GROUP BY team_id, full_name
"""

TEAM_LEADERS = f"""
SELECT team_id, stat, (row_number() OVER (PARTITION BY team_id, stat ORDER BY average DESC, player_id))::INT AS place,
       player_id, full_name, games, average
FROM (SELECT team_id, stat, player_id, count(value) AS games, avg(value) AS average FROM {_STAT_VALUES} GROUP BY ALL)
JOIN players USING (player_id)
SEMI JOIN teams USING (team_id)
WHERE games >= 10
QUALIFY place <= 3
"""

LINES_WITH_OPPONENT = """
SELECT g.*, t.team_id AS opponent_id, t.full_name AS opponent
FROM game_logs g
JOIN (SELECT * FROM teams QUALIFY team_id = min(team_id) OVER (PARTITION BY abbreviation)) t
  ON t.abbreviation = string_split(g.matchup, ' ')[-1]
"""

OPPONENT_ALLOWED = f"""
SELECT opponent_id AS team_id, opponent AS team, count(DISTINCT game_id) AS games, count(*) AS player_games,
       avg(points) AS pts_allowed, avg(rebounds) AS reb_allowed, avg(assists) AS ast_allowed
FROM ({LINES_WITH_OPPONENT})
GROUP BY opponent_id, opponent
"""

TEAM_MONTH_ROLLUP = """
SELECT ['team_month', 'team', 'month', 'all'][1 + grouping(team_id, month_start)] AS grain, team_id, month_start,
       count(DISTINCT player_id) AS players, count(DISTINCT game_id) AS games,
       sum(points)::BIGINT AS total_points, avg(points) AS pts_avg
FROM (SELECT *, date_trunc('month', game_date)::DATE AS month_start FROM game_logs)
WHERE team_id IS NOT NULL AND game_date IS NOT NULL
GROUP BY CUBE (team_id, month_start)
HAVING count(*) > 0
"""
