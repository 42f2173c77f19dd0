"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hoopledger.functions.columns import aliased
from hoopledger.session import settings
from hoopledger.sources.files import TemporaryFolder

# A step's shuffle files are no longer needed once its output table is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TemporaryFolder(spark, _get_scratch_root(spark), prefix).path


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and ``aggregates`` in the same pass that writes ``df``."""
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows"), *aliased(aggregates)),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return a ``rows`` count and the given aggregates."""
    return _write(df, create_scratch_folder(df.sparkSession, "table"), {}, aggregates)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage. The table is kept until the application exits.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics for join planning.
    """
    return materialize_with_metrics(df)[0]


class IntermediateTables:
    """Manages a job's intermediate tables. Each is deleted by ``release``, or when the ``with`` block exits.

    Only folders created by this object are deleted. Use ``materialize`` for results that must outlive the block.
    """

    def __init__(
        self, spark: SparkSession, parquet_options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = parquet_options or {}
        self._folders = {}

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def write(self, df: DataFrame) -> DataFrame:
        return self.write_measured(df)[0]

    def write_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        folder = TemporaryFolder(self._spark, _get_scratch_root(self._spark), "step")
        with settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            table, stats = _write(df, folder.path, self._options, aggregates)
        self._folders[table] = folder
        return table, stats

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()


def _write(
    df: DataFrame,
    folder: str,
    options: Mapping[str, str],
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, dict]:
    observed_df, observation = observe_metrics(df, **aggregates)
    observed_df.write.options(**options).parquet(f"{folder}/rows")
    return (
        df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows"),
        observation.get,
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="hoopledger-")
