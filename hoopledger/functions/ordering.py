"""Sort keys for ordering games chronologically."""

from pyspark.sql import Column
from pyspark.sql.functions import desc, isnull


def game_order() -> list[Column | str]:
    """Return ascending sort keys: game date with nulls last, then game id."""
    return [isnull("game_date"), "game_date", "game_id"]


def latest_first() -> list[Column]:
    """Return sort keys that reverse ``game_order``."""
    return [desc(column) for column in game_order()]
