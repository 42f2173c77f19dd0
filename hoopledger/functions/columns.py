"""Helpers that operate on multiple columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a ``withColumns``-style mapping to aliased columns for ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def any_null(col_names: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in col_names))
