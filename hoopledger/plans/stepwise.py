"""Run each step of the daily job independently, against a store that retains its history.

Unlike a rebuild, these steps keep the games of players who are inactive, unlisted or whose API calls fail. Each step
is idempotent, runs as one commit, shares data with the others only through the store, and returns its row counts.
"""

from pyspark.sql import DataFrame

from hoopledger.plans import steps
from hoopledger.plans.steps import Counts
from hoopledger.schemas import PLAYERS
from hoopledger.sources.service import (
    DEFAULT_POLICY,
    DEFAULT_SEASON,
    FetchPolicy,
    Service,
)
from hoopledger.sources.store import Store


def reload_dimensions(
    store: Store, raw_teams: DataFrame, raw_players: DataFrame, cascade: bool = False
) -> Counts:
    """Overwrite the teams and players tables. With ``cascade``, also truncate ``game_logs``."""
    with store.transaction() as tx:
        return steps.load_lists(tx, raw_teams, raw_players, cascade)


def load_game_logs(
    store: Store,
    service: Service,
    season: str = DEFAULT_SEASON,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> Counts:
    """Fetch every active player's season, merge it into ``game_logs``, and backfill missing team ids."""
    with store.transaction() as tx:
        return steps.fetch_responses(
            tx, tx.read(PLAYERS), service, season, policy
        ) | steps.load_answers(tx)


def load_landed(store: Store, raw: DataFrame) -> Counts:
    """Merge landed rows into ``game_logs``, and backfill missing team ids."""
    with store.transaction() as tx:
        return steps.load_landed(tx, raw)


def replay_quarantine(store: Store) -> Counts:
    """Load quarantined landed rows that are valid against the current dimensions; update the reasons for the rest."""
    with store.transaction() as tx:
        return steps.replay_quarantine(tx)


def compute_metrics(store: Store) -> Counts:
    """Recompute and overwrite the rolling means and the season summary."""
    with store.transaction() as tx:
        return steps.compute_metrics(tx)


def detect_outliers(store: Store) -> Counts:
    """Recompute and overwrite the hot and cold statuses from the stored rolling means and season summary."""
    with store.transaction() as tx:
        return steps.detect_outliers(tx)
