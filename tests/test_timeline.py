import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
)

from hoopledger.operators.timeline import Timeline
from hoopledger.sources.files import create_report_df
from tests.helpers import physical_plan, collect_sorted_rows


@pytest.fixture
def events(spark):
    """Return randomly ordered events with two hot keys, many low-frequency keys and a null key."""
    rng = random.Random(1)
    keys = (
        [0] * 9000
        + [1] * 3000
        + [None] * 1500
        + [rng.randrange(2, 400) for _ in range(6000)]
    )
    rows = [
        (key, n, rng.choice([None, 1, 2, 7]), int(rng.random() < 0.002))
        for n, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return create_report_df(spark, rows, "key bigint, time int, value int, label int")


def test_frames_running_totals_and_run_numbers_match_plain_window(
    events, large_scale_plans
):
    timeline = Timeline.of(events, ["key"], ["time"], before=10, after=5)
    actual = (
        timeline.with_columns(
            {
                "mean": avg("value").over(timeline.trailing(10)),
                "ahead": lead("time", 5).over(timeline.window),
            }
        )
        .with_running_totals({"total": coalesce("value", lit(0))})
        .with_run_numbers("run", "label")
        .with_columns(
            {"earlier": lag(struct("mean", "total", "run")).over(timeline.window)}
        )
        .rows()
    )

    window = Window.partitionBy("key").orderBy("time")
    expected = events.withColumns(
        {
            "mean": avg("value").over(window.rowsBetween(-9, 0)),
            "ahead": lead("time", 5).over(window),
            "total": F.sum(coalesce("value", lit(0))).over(window),
            "run": count_if(~col("label").eqNullSafe(lag("label").over(window))).over(
                window
            ),
        }
    ).withColumn("earlier", lag(struct("mean", "total", "run")).over(window))
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_hot_key_is_split_across_window_partitions(events, large_scale_plans):
    timeline = Timeline.of(events, ["key"], ["time"], before=9)
    unbounded_window = timeline.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_sizes = timeline.with_columns(
        {"size": count("*").over(unbounded_window)}
    ).rows()
    assert partition_sizes.filter("key = 0").agg(F.max("size")).first()[0] < 9000 / 7


def test_plan_is_unchanged_without_hot_keys(events):
    timeline = Timeline.of(events, ["key"], ["time"], before=9)
    assert physical_plan(timeline.rows()) == physical_plan(events)
