"""Size checks for choosing broadcast joins and detecting skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_SETTING = "spark.hoopledger.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def compute_rows_per_slice(spark: SparkSession, total_rows: int) -> float:
    """Return the target rows per task for a single key: a fraction of the average shuffle partition size."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    return max(min_slice_rows, total_rows / (_SLICES_PER_PARTITION * num_partitions))


def sample_for_skew(
    df: DataFrame, samples_per_slice: int, estimated_rows: int | None = None
) -> DataFrame | None:
    """Sample about ``samples_per_slice`` rows per slice, or return None if ``df`` is too small to have a skewed key.

    The sample size scales with the number of shuffle partitions, not the data volume. The sample only affects
    partitioning, never results. Triggers a count of ``df`` unless ``estimated_rows`` is given.
    """
    total_rows = df.count() if estimated_rows is None else estimated_rows
    rows_per_slice = compute_rows_per_slice(df.sparkSession, total_rows)
    return (
        df.sample(min(1.0, samples_per_slice / rows_per_slice), seed=0)
        if total_rows >= 2 * rows_per_slice
        else None
    )


def collect_to_local_table(summary_df: DataFrame) -> DataFrame | None:
    """Collect an aggregated skew sample into a local DataFrame, or return None if it is empty.

    The summary has at most one row per slice, so it is safe to broadcast. Collecting it ensures that every branch
    of a query plan, and every retried task, partitions the rows identically.
    """
    arrow_table = summary_df.toArrow()
    return (
        summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
        if arrow_table.num_rows
        else None
    )
