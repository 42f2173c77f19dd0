import datetime
import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hoopledger.functions.numbers import round_metric, rounded_ratio
from hoopledger.functions.statistics import Moments
from hoopledger.functions.text import (
    opponent_code,
    own_code,
    parse_game_date,
    parse_number,
    venue,
)
from hoopledger.session import settings
from hoopledger.sources.files import create_report_df


def evaluate(spark, column_fn, values, data_type="string"):
    result_df = create_report_df(
        spark, ([value] for value in values), f"value {data_type}"
    ).select(column_fn(col("value")))
    return [row[0] for row in result_df.collect()]


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_dates_are_parsed_strictly_under_any_parser_policy(spark, policy):
    valid_cases = {
        "OCT 22, 2024": datetime.date(2024, 10, 22),
        "apr 3, 2025": datetime.date(2025, 4, 3),
        "fEb 29, 2024": datetime.date(2024, 2, 29),
    }
    invalid_values = [
        "FEB 29, 2025",
        "2024-10-22",
        "OCT 22 2024",
        "October 22, 2024",
        "OCT 022, 2024",
        "OCT 0, 2024",
        "",
        None,
    ]
    invalid_values += [
        " OCT 22, 2024",
        "OCT 22, 2024\n",
        "OCT 22, 24",
        "OCT 22, 0000",
        "XYZ 22, 2024",
        "OCT ２２, 2024",
    ]
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert evaluate(spark, parse_game_date, [*valid_cases, *invalid_values]) == [
            *valid_cases.values(),
            *[None] * len(invalid_values),
        ]


def test_minutes_are_parsed_leniently(spark):
    valid_cases = {
        "34.5": 34.5,
        " 7 ": 7.0,
        "-2": -2.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "007": 7.0,
    }
    invalid_values = [
        "34:12",
        "12,5",
        "DNP",
        "NaN",
        "Infinity",
        "1e999",
        "",
        ".",
        "1d",
        "0x10",
        "1_0",
        "7\n",
        "9" * 5000,
        None,
    ]
    assert evaluate(spark, parse_number, [*valid_cases, *invalid_values]) == [
        *valid_cases.values(),
        *[None] * len(invalid_values),
    ]


def test_matchups_are_split_without_trimming(spark):
    matchups = [
        "AAA vs. BBB",
        "AAA @ BBB",
        " AAA @ BBB ",
        "AAA",
        "AAA\xa0@\xa0BBB",
        None,
    ]
    assert evaluate(spark, own_code, matchups) == [
        "AAA",
        "AAA",
        "",
        "AAA",
        matchups[4],
        None,
    ]
    assert evaluate(spark, opponent_code, matchups) == [
        "BBB",
        "BBB",
        "",
        "AAA",
        matchups[4],
        None,
    ]
    assert evaluate(spark, venue, matchups) == [
        "home",
        "away",
        "away",
        "unknown",
        "unknown",
        "unknown",
    ]


@pytest.mark.parametrize("places", [2, 3])
def test_metric_rounding_matches_numpy(spark, places):
    ratios = (np.arange(1000)[:, None] / np.arange(1, 83)).ravel()
    rounded = evaluate(
        spark, lambda value: round_metric(value, places), ratios, "double"
    )
    assert rounded == ratios.round(places).tolist()


def test_rounding_never_returns_negative_zero(spark):
    (rounded,) = evaluate(
        spark, lambda value: round_metric(value, 3), [-0.0001], "double"
    )
    assert math.copysign(1, rounded) == 1


def test_team_averages_round_half_away_from_zero(spark):
    assert evaluate(
        spark, lambda total: rounded_ratio(total, lit(4), 1), [41, -41], "bigint"
    ) == [10.3, -10.3]
    assert evaluate(
        spark, lambda total: rounded_ratio(total, lit(0), 1), [0], "bigint"
    ) == [None]


@pytest.mark.parametrize(
    "values",
    [[1, 2, 4], [2**31 - 1] * 9, [2**31 - 1, 2**31 - 2] * 9, [-(2**31), 2**31 - 1] * 9],
)
def test_sample_std_is_exact_at_int_bounds(spark, values):
    (std,) = evaluate(
        spark,
        lambda value: Moments.of_group(value).sample_std(),
        [*values, None],
        "int",
    )
    assert std == pytest.approx(statistics.stdev(values), rel=1e-15, abs=0)
