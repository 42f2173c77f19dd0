"""Helpers for configuring a Spark session and submitting work to it."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These only affect performance; every job gives the same results in a session without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages block sizes above 2,000 shuffle partitions, which prevents skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hoopledger",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, skipping any that already have the requested value."""
    current = {name: spark.conf.get(name, None) for name in overrides}
    to_restore = {
        name: value for name, value in current.items() if value != str(overrides[name])
    }
    try:
        for name in to_restore:
            spark.conf.set(name, str(overrides[name]))
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in threads, so that a small write does not leave the cluster idle; return their results.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
