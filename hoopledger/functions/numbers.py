"""Rounding and cleaning helpers for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, nanvl, rint, signum, try_divide, when


def round_metric(value: Column, places: int) -> Column:
    """Round as NumPy does: scale the double, take the nearest integer with ties to even, and scale back.

    Spark's ``round`` and ``bround`` use the decimal string representation of a double and can differ near ties.
    Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    scale = float(10**places)
    return rint(value * scale) / scale + 0.0


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """Divide two integers using decimal arithmetic and round half away from zero; return null if ``count`` is zero."""
    return F.round(try_divide(total.cast("decimal(20,0)"), count), places).cast(
        "double"
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it does not propagate through averages or compare as the largest value."""
    return nanvl(value, lit(None))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def signed_log(col_name: str) -> Column:
    """Apply a sign-preserving ``log1p`` transform, which is approximately linear near zero."""
    return signum(col_name) * log1p(F.abs(col(col_name).cast("double")))
