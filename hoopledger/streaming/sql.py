"""Batch DuckDB SQL equivalents of the streaming jobs' final output, used as reference queries in the tests."""

from hoopledger.analytics import sql as analytics
from hoopledger.ingest import sql as ingest
from hoopledger.plans.sql import PLAYER_OVERVIEW, UPSERTED_AND_BACKFILLED

INCREMENTAL_GAME_LOGS = UPSERTED_AND_BACKFILLED

INCREMENTAL_PLAYER_OVERVIEW = analytics.over(INCREMENTAL_GAME_LOGS, PLAYER_OVERVIEW)

INCREMENTAL_TEAM_COMPARISON = analytics.over(
    INCREMENTAL_GAME_LOGS, analytics.TEAM_COMPARISON
)

FEED_ROLLING_STATS = analytics.over(
    ingest.merge_rows(ingest.accepted_rows(), "SELECT * FROM game_logs LIMIT 0"),
    analytics.ROLLING_STATS,
)

CHANGED_ROWS = f"""
WITH changes AS (
    SELECT *, (points, rebounds, assists, minutes, plus_minus) AS correctable
    FROM ({ingest.accepted_rows()})
    QUALIFY correctable IS DISTINCT FROM lag(correctable) OVER (PARTITION BY game_id, player_id ORDER BY seq)
)
SELECT seq, game_id, player_id, (row_number() OVER (PARTITION BY game_id, player_id ORDER BY seq))::INT AS revision,
       points, rebounds, assists, minutes, plus_minus
FROM changes
"""

# Table snapshots after each run date and before the first. Each (run date, player) is treated as a separate player.
_DAILY_STATES = f"""
WITH run_dates AS (
    SELECT fetched_at::DATE AS run_date FROM raw_game_logs UNION SELECT DATE '-infinity'
), sightings AS (
    SELECT player_id, game_id, game_date, points, seq, fetched_at::DATE AS since FROM ({ingest.accepted_rows()})
    UNION ALL SELECT player_id, game_id, game_date, points, NULL, DATE '-infinity' FROM game_logs
)
SELECT {{'run_date': run_date, 'id': s.player_id}} AS player_id, game_id,
       first(game_date ORDER BY seq NULLS FIRST) AS game_date, last(points ORDER BY seq NULLS FIRST) AS points
FROM run_dates JOIN sightings s ON since <= run_date
GROUP BY run_date, s.player_id, game_id
"""

STATUS_ALERTS = f"""
WITH statuses AS (
    SELECT unnest(player_id), status, pts_zscore FROM ({analytics.over(_DAILY_STATES, analytics.PLAYER_OUTLIERS)})
)
SELECT run_date, id AS player_id, lag(status, 1, 'normal') OVER (PARTITION BY id ORDER BY run_date) AS old_status,
       status AS new_status, pts_zscore
FROM statuses
QUALIFY old_status != new_status AND isfinite(run_date)
"""

FEED_HOURS = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS landed, count(reason) AS rejected,
       count(DISTINCT player_id) FILTER (reason IS NULL) AS players,
       count(*) FILTER (reason IS NULL AND fetched_at::DATE - game_date > 1) AS late,
       (max(fetched_at::DATE - game_date) FILTER (reason IS NULL))::INT AS max_delay_days
FROM ({ingest.validate_rows()})
GROUP BY hour_start
"""

FETCH_HEALTH = """
SELECT window_start, count(*) AS calls, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status NOT IN (200, 429)) AS errors,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM api_responses
)
GROUP BY window_start
"""
