"""Global and per-key top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in a new ``place`` column.

    Spark plans a filtered ``row_number`` as a ``WindowGroupLimit``, which limits every key to ``n`` rows within
    each map task, before the shuffle. A hot key therefore never sends all of its rows to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_k(df: DataFrame, by: str, k: int, ties: str) -> DataFrame:
    """Return the ``k`` rows with the highest ``by``, nulls last, breaking ties by ascending ``ties``."""
    return df.orderBy(desc_nulls_last(by), ties).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, ties: str) -> DataFrame:
    """Return the ``k`` rows with the lowest ``by``, nulls last, breaking ties by ascending ``ties``."""
    return df.orderBy(asc_nulls_last(by), ties).limit(k)
