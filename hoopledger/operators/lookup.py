"""Skew-tolerant many-to-one joins between fact and dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hoopledger.functions.columns import any_null
from hoopledger.operators.skew import (
    get_broadcast_threshold,
    fits_broadcast,
    collect_to_local_table,
    sample_for_skew,
)

MAX_LISTED_VALUES = 1000

_SAMPLES_PER_SALT = 32


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` (inner, left, semi or anti), handling skew from hot or null join keys.

    A dimension within the broadcast threshold is broadcast. Otherwise ``HotKeySalter`` salts hot keys with a hash
    of ``spread_by``. If ``facts`` is expensive to evaluate, pass ``skewed_like`` to sample for hot keys instead.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    salter = HotKeySalter.plan(facts if skewed_like is None else skewed_like, key)
    return salter.join(salter.deal(facts, spread_by), dimension, how)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return a superset of the rows in ``df`` that match ``keys``. Pass ``key_count`` to avoid counting the keys.

    Use before a join with a small batch to avoid shuffling a large table. Only an eight-byte hash per key is
    broadcast; if even the hashes exceed the broadcast threshold, ``df`` is returned unfiltered.
    """
    if 8 * (keys.count() if key_count is None else key_count) > get_broadcast_threshold(
        df.sparkSession
    ):
        return df
    # Cast first: equal numbers only have equal hashes if their types match.
    hashes = keys.select(
        xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys.columns))
    )
    return df.join(
        broadcast(hashes.toDF("_wanted")),
        xxhash64(*keys.columns) == col("_wanted"),
        "left_semi",
    )


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build an ``IN`` predicate from an integer column of ``df`` that Parquet can use to skip pages.

    Falls back to an always-true predicate if there are more than ``MAX_LISTED_VALUES`` distinct values.
    """
    values = [
        value
        for (value,) in df.select(column)
        .dropna()
        .distinct()
        .take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) > MAX_LISTED_VALUES:
        return lit(True)
    return (
        expr(f"{column} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else lit(False)
    )


@dataclass(frozen=True)
class HotKeySalter:
    """Salts only the hot keys of a join: their fact rows are distributed over as many salt buckets as needed,
    and their dimension rows are replicated to each bucket. Without hot keys, the join is unsalted.
    """

    key: list[str]
    hot: DataFrame | None

    @classmethod
    def plan(cls, df: DataFrame, key: list[str]) -> HotKeySalter:
        """Sample ``df`` to find the hot keys, those large enough to fill two or more salt buckets."""
        sample = sample_for_skew(
            df.select(struct(*key).alias("_hot_key")), _SAMPLES_PER_SALT
        )
        if sample is None:
            return cls(key, None)
        n_salts = floor(count("*") / _SAMPLES_PER_SALT)
        return cls(
            key,
            collect_to_local_table(
                sample.groupBy("_hot_key")
                .agg(n_salts.alias("_lanes"))
                .filter("_lanes > 1")
            ),
        )

    @property
    def salted_key(self) -> list[str]:
        return self.key if self.hot is None else [*self.key, "_lane"]

    def deal(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Salt ``facts`` with a hash rather than a random number, so task retries partition rows deterministically.

        Null keys never match, so their rows can take any salt value.
        """
        salt = xxhash64(*spread_by)
        has_null_key = any_null(self.key)
        return self._with_lane(
            facts,
            lambda n_salts: when(has_null_key, salt).otherwise(pmod(salt, n_salts)),
        )

    def join(
        self, salted_facts: DataFrame, dimension: DataFrame, how: str
    ) -> DataFrame:
        """Join the result of ``deal`` to a dimension on the salted key."""
        replicated = self._with_lane(
            dimension, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
        )
        return salted_facts.join(replicated, self.salted_key, how).drop("_lane")

    def _with_lane(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return df
        joined = df.join(
            broadcast(self.hot), struct(*self.key) == col("_hot_key"), "left"
        )
        return joined.withColumn("_lane", salt_fn(coalesce("_lanes", lit(1)))).drop(
            "_hot_key", "_lanes"
        )
