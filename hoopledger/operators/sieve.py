"""Bloom filter pruning to avoid shuffling a large table when there are too many join keys to broadcast.

The keys are aggregated into a Bloom filter, stored as a small DataFrame that is broadcast instead of the keys.
Its false positive rate is about 1%, so it is only used to prefilter rows for an exact operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from hoopledger.operators.lookup import prefilter_by_keys
from hoopledger.operators.skew import get_broadcast_threshold

_BYTES_PER_BROADCAST_KEY = 48
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 12, 3
# The broadcast threshold is meant for compressed files, whose hash tables take several times as much memory.
_BLOOM_BROADCAST_LIMIT_FACTOR = 4

# Each key sets four bits in one word. 24 hash bits select those bits, 4 select the word, and the rest select the block.
_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS
_WORD_INDEX_EXPR = "shiftright(_spot, 24)"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, shiftright(_spot, {shift}) & 63)" for shift in (0, 6, 12, 18)
)


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Return whether ``key_count`` keys fit within the broadcast threshold."""
    return key_count * _BYTES_PER_BROADCAST_KEY <= max(
        0, get_broadcast_threshold(spark)
    )


def can_broadcast_bloom_filter(spark: SparkSession, key_count: int) -> bool:
    """Return whether the largest broadcastable Bloom filter is still selective with ``key_count`` keys."""
    return _max_bloom_blocks(spark) * _BLOCK_BITS > key_count * _FEWEST_BITS_PER_KEY


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys_df``, without shuffling it.

    Rows with equal keys go to the same output. ``keys_df`` must be deterministic. ``key_count`` is only used to
    size the Bloom filter; if no filter can be broadcast, all rows are returned as possible matches.
    """
    if not can_broadcast_bloom_filter(df.sparkSession, key_count):
        return df, df.limit(0)
    num_blocks = min(
        _max_bloom_blocks(df.sparkSession), key_count * _BITS_PER_KEY // _BLOCK_BITS + 1
    )
    # Cast the keys first: equal numbers only have equal hashes if their types match.
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    position_exprs = (
        f"shiftrightunsigned(_hash, 28) % {num_blocks} AS _block",
        f"int(_hash & {2**28 - 1}) AS _spot",
    )

    word_aggs = ", ".join(
        f"bit_or(if(_word = {word}, _mask, 0L))" for word in range(_BLOCK_WORDS)
    )
    # Repartition first: map-side aggregation would make every task shuffle its own full-size Bloom filter.
    positions_df = (
        keys_df.select(key_hash.alias("_hash"))
        .selectExpr(*position_exprs)
        .repartition("_block")
    )
    masks_df = positions_df.selectExpr(
        "_block", f"{_WORD_INDEX_EXPR} AS _word", f"{_BIT_MASK_EXPR} AS _mask"
    )
    bloom_df = masks_df.groupBy("_block").agg(expr(f"array({word_aggs}) AS _words"))

    probe_df = (
        df.withColumn("_hash", key_hash)
        .selectExpr("*", *position_exprs)
        .join(broadcast(bloom_df), "_block", "left")
    )
    might_match = expr(
        f"(({_BIT_MASK_EXPR}) & ~coalesce(_words[{_WORD_INDEX_EXPR}], 0L)) = 0"
    )
    return probe_df.filter(might_match).select(*df.columns), probe_df.filter(
        ~might_match
    ).select(*df.columns)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Return a superset of the ``df`` rows matching ``keys_df``. Like ``prefilter_by_keys``, but for far more keys."""
    return (
        prefilter_by_keys(df, keys_df, key_count)
        if can_broadcast_keys(df.sparkSession, key_count)
        else split_by_bloom_filter(df, keys_df, key_count)[0]
    )


def bloom_filter_join(
    df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    right_row_count: int,
) -> DataFrame:
    """Perform an exact left or anti join to a narrow table, shuffling only the rows of ``df`` that might match."""
    if can_broadcast_keys(df.sparkSession, right_row_count):
        return df.join(broadcast(right_df), list(join_keys), how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, right_df.select(*join_keys), right_row_count
    )
    return candidates_df.join(right_df, list(join_keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _max_bloom_blocks(spark: SparkSession) -> int:
    return (
        8
        * _BLOOM_BROADCAST_LIMIT_FACTOR
        * get_broadcast_threshold(spark)
        // _BLOCK_BITS
    )
