"""Approximate profiling of large tables using fixed-size sketches, with a single scan and minimal shuffle.

Sketches are merged in two stages, first per day or per group of input partitions, to limit the number of
sketches in the final merge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    substring_index,
    xxhash64,
)

from hoopledger.functions.numbers import finite

PERCENTILES = (25, 50, 75, 90, 99)
PROFILED_STATS = ("points", "rebounds", "assists", "minutes")

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.0005, with 99 percent confidence.
_KLL_SIZE = 8192
_PARTITIONS_PER_MERGE = 512


def approx_coverage(logs: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players and games per day, per month and overall."""
    id_columns = {"players": "player_id", "games": "game_id"}
    sketches = (
        hll_sketch_agg(xxhash64(col), _HLL_LOG_REGISTERS).alias(name)
        for name, col in id_columns.items()
    )
    daily_sketches = (
        _filter_dated_games(logs)
        .groupBy("game_date")
        .agg(count("*").alias("row_count"), *sketches)
    )
    periods = explode(array(F.col("game_date").cast("string"), _month(), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def approx_stat_percentiles(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate single-game percentiles of the profiled statistics, per month and overall."""
    stat_columns = [
        finite(F.col(stat).cast("double")).alias(stat) for stat in PROFILED_STATS
    ]
    daily_sketches = (
        _filter_dated_games(logs)
        .select("game_date", *stat_columns)
        .groupBy("game_date")
        .agg(
            *(
                struct(
                    count(stat).alias("n"),
                    kll_sketch_agg_double(stat, _KLL_SIZE).alias("sketch"),
                ).alias(stat)
                for stat in PROFILED_STATS
            )
        )
        .unpivot("game_date", list(PROFILED_STATS), "stat", "day")
        .filter("day.n > 0")
    )
    ranks = lit([pct / 100 for pct in percentiles])
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("day.sketch", _KLL_SIZE), ranks
    )
    return (
        daily_sketches.withColumn("period", explode(array(_month(), lit("all"))))
        .groupBy("period", "stat")
        .agg(
            F.sum("day.n").alias("n"),
            estimates.alias("estimate"),
            lit(list(percentiles)).alias("pct"),
        )
        .select("period", "stat", "n", inline(arrays_zip("pct", "estimate")))
        .select("period", "stat", "pct", "n", "estimate")
    )


def approx_heavy_keys(
    df: DataFrame, key: str, inverse_threshold: int = 1000
) -> DataFrame:
    """Find heavy hitters (non-null keys with frequency above ``1 / inverse_threshold``) and their ``estimated_rows``.

    The frequent-items sketch is sized so that its error is under 25% of that threshold. A cutoff at 75% of the
    threshold therefore returns every heavy hitter and no key below half the threshold.
    """
    max_items_tracked = 11 * inverse_threshold
    return (
        df.filter(isnotnull(key))
        .withColumn("_group", floor(spark_partition_id() / _PARTITIONS_PER_MERGE))
        .groupBy("_group")
        .agg(
            expr(f"approx_top_k_accumulate({key}, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches to combine.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .withColumn(
            "top", expr(f"approx_top_k_estimate(sketch, {2 * inverse_threshold})")
        )
        .selectExpr(f"inline(top) AS ({key}, estimated_rows)", "total")
        .filter(F.col("estimated_rows") > F.col("total") * (0.75 / inverse_threshold))
        .drop("total")
    )


def _filter_dated_games(logs: DataFrame) -> DataFrame:
    return logs.filter("game_date IS NOT NULL")


def _month() -> Column:
    return substring_index(F.col("game_date").cast("string"), "-", 2)
