"""DuckDB reference queries for the models expressible in plain SQL. Tests compare the Spark jobs against these."""

from hoopledger.analytics.sql import DECIDED_GAMES

COMPETITION_GROUPS = """
WITH RECURSIVE sides AS (
    SELECT DISTINCT game_id, team_id FROM game_logs WHERE team_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.team_id AS here, b.team_id AS there FROM sides a JOIN sides b USING (game_id)
), reachable(team_id, other) AS (
    SELECT here, there FROM links
    UNION
    SELECT team_id, there FROM reachable JOIN links ON other = here
)
SELECT team_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY team_id
"""

TEAM_ELO = f"""
WITH RECURSIVE games AS (
    SELECT *, dense_rank() OVER (ORDER BY game_date) AS day FROM ({DECIDED_GAMES}) WHERE game_date IS NOT NULL
), sides AS MATERIALIZED (
    SELECT day, game_date, winner AS team_id, loser AS opponent_id, 1 AS sign FROM games
    UNION ALL SELECT day, game_date, loser, winner, -1 FROM games
), ratings(day, team_id, game_date, games, rating) AS (
    SELECT DISTINCT 0, team_id, NULL::DATE, 0::BIGINT, 1500::DOUBLE FROM sides
    UNION ALL
    SELECT r.day + 1, r.team_id, max(s.game_date), count(s.sign),
           r.rating + coalesce(sum(s.sign * 20 / (1 + pow(10, s.sign * (r.rating - o.rating) / 400))), 0)
    FROM ratings r
    LEFT JOIN sides s ON s.day = r.day + 1 AND s.team_id = r.team_id
    LEFT JOIN ratings o ON o.team_id = s.opponent_id
    WHERE r.day < (SELECT max(day) FROM sides)
    GROUP BY r.day, r.team_id, r.rating
)
SELECT team_id, game_date, games, rating FROM ratings WHERE games > 0
"""
