"""Mean, standard deviation and hot/cold z-score classification."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when


class Moments(NamedTuple):
    """Count, sum and sum of squares of an integer column.

    All three are exact and additive. A standard deviation derived from them is therefore bit-identical
    regardless of partitioning, and whether it comes from an aggregate, a running total or incremental
    updates. Downstream threshold checks on rounded values rely on this.
    """

    n: Column
    total: Column
    squares: Column

    @classmethod
    def of_row(cls, value: Column) -> Moments:
        """Return a single row's contribution to the moments; a null contributes zero to each."""
        value_or_zero = coalesce(value, lit(0)).cast("bigint")
        decimal_value = value_or_zero.cast("decimal(18,0)")
        return cls(
            value.isNotNull().cast("bigint"),
            value_or_zero,
            decimal_value * decimal_value,
        )

    @classmethod
    def of_group(cls, value: Column) -> Moments:
        """Return aggregate expressions that compute the moments of a group."""
        return cls(*(F.sum(term) for term in cls.of_row(value)))

    @classmethod
    def from_columns(cls) -> Moments:
        """Read the moments from existing ``n``, ``total`` and ``squares`` columns."""
        return cls(*(col(name) for name in cls._fields))

    def mean(self) -> Column:
        return try_divide(self.total, self.n)

    def sample_std(self) -> Column:
        """Return the sample standard deviation, or null if there are fewer than two values."""
        total = self.total.cast("decimal(19,0)")
        variance_numerator = (self.squares * self.n - total * total).cast("double")
        return when(self.n > 1, sqrt(variance_numerator / (self.n * (self.n - 1.0))))


def consistency(std: Column, mean: Column) -> Column:
    """Return the coefficient of variation (lower is more consistent), or null if the mean is not positive."""
    return when(mean > 0, std / mean)


def form_zscore(
    recent_mean: Column, baseline_mean: Column, std: Column, num_games: int
) -> Column:
    """Return the z-score of a mean over ``num_games`` games, in standard errors; null if ``std`` is zero or null."""
    return try_divide(recent_mean - baseline_mean, std / math.sqrt(num_games))


def classify(zscore: Column, hot_threshold: float, cold_threshold: float) -> Column:
    """Label a z-score ``hot``, ``cold`` or ``normal``. Both thresholds are inclusive, and null is ``normal``."""
    return (
        when(zscore >= hot_threshold, "hot")
        .when(zscore <= cold_threshold, "cold")
        .otherwise("normal")
    )
