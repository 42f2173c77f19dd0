"""Anomaly detection for recent form and individual games."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    sort_array,
)

from hoopledger.analytics.metrics import RECENT_GAMES, last_games
from hoopledger.models.profiles import PROFILE_STATS
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.timeline import Timeline
from hoopledger.sources.scratch import materialize

# The resamples form a Korobov lattice: their count is prime, and the multiplier spreads five draws evenly.
RESAMPLES = 2039
_LATTICE_MULTIPLIER = 182


def estimate_form_p_values(logs: DataFrame, min_games: int = 10) -> DataFrame:
    """Estimate upper- and lower-tail p-values for a player's recent points total against random draws from their season.

    Uses stratified resampling, so normality is not assumed. Across the resamples, each draw visits every one of the
    player's evenly spaced score quantiles once, and each draw visits them in a different order.
    """
    recent = (
        last_games(logs)
        .groupBy("player_id")
        .agg(
            F.count("points").cast("int").alias("recent_games"),
            F.sum("points").alias("recent_points"),
        )
        .filter("recent_games > 0")
    )
    strides = (
        pow(_LATTICE_MULTIPLIER, draw, RESAMPLES) for draw in range(RECENT_GAMES)
    )
    resampled_total = " + ".join(
        f"if(recent_games > {draw}, quantiles[resample * {stride} % {RESAMPLES}], 0L)"
        for draw, stride in enumerate(strides)
    )
    return (
        recent.join(_compute_score_quantiles(logs, min_games), "player_id")
        .withColumn("resample", explode(sequence(lit(0), lit(RESAMPLES - 1))))
        .withColumn("excess", expr(f"{resampled_total} - recent_points"))
        .groupBy(*recent.columns)
        .agg(
            expr("avg(int(excess >= 0)) AS p_high"),
            expr("avg(int(excess <= 0)) AS p_low"),
        )
    )


def detect_unusual_box_scores(logs: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return the box scores whose six stats have a Mahalanobis distance from the mean greater than ``threshold``.

    Takes two scans, one for the moments and one for scoring, without shuffling rows. The result is empty if the
    covariance matrix is singular.
    """
    complete_logs = logs.dropna(subset=PROFILE_STATS)
    terms = ("1", *PROFILE_STATS)
    axes = _compute_whitening_matrix(_compute_gram_matrix(complete_logs, terms))
    squares = (
        f"pow({' + '.join(f'({w!r}D) * {term}' for w, term in zip(axis, terms) if w)}, 2)"
        for axis in axes
    )
    distance = f"sqrt({' + '.join(squares)})" if axes else "double(NULL)"
    return complete_logs.selectExpr(
        "game_id", "player_id", f"{distance} AS distance"
    ).filter(col("distance") > threshold)


def _compute_score_quantiles(logs: DataFrame, min_games: int) -> DataFrame:
    """Compute ``RESAMPLES`` evenly spaced midpoint score quantiles for each player with at least ``min_games`` games."""
    scored = logs.filter("points IS NOT NULL")
    score_counts = scored.groupBy("player_id", "points").agg(
        F.count("*").alias("games")
    )
    season_counts = (
        scored.groupBy("player_id")
        .agg(F.count("*").alias("season"))
        .filter(col("season") >= min_games)
    )
    score_counts = materialize(
        lookup_join(
            score_counts,
            season_counts,
            "player_id",
            "inner",
            spread_by=["points"],
            skewed_like=scored,
        )
    )

    def quantile_count_sql(cumulative_games: str) -> str:
        return f"(2 * {RESAMPLES} * ({cumulative_games}) + season) div (2 * season)"

    quantiles_per_score = f"int({quantile_count_sql('so_far')} - {quantile_count_sql('so_far - games')}) AS share"
    return (
        Timeline.of(score_counts, ["player_id"], ["points"])
        .with_running_totals({"so_far": col("games")})
        .rows()
        .selectExpr("player_id", "points", quantiles_per_score)
        .filter("share > 0")
        .groupBy("player_id")
        .agg(
            flatten(
                sort_array(collect_list(array_repeat("points", col("share"))))
            ).alias("quantiles")
        )
    )


def _compute_gram_matrix(df: DataFrame, terms: tuple[str, ...]) -> np.ndarray:
    """Compute the exact sums of pairwise products of the integer ``terms``, as a symmetric matrix of fractions.

    Falls back to the much slower decimal sums only if a 64-bit sum overflows.
    """
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = [f"bigint({terms[i]}) * {terms[j]}" for i, j in pairs]
    sums = df.selectExpr(*(f"try_sum({product})" for product in products)).first()
    if any(total is None for total in sums):
        sums = df.selectExpr(
            *(f"sum(CAST({product} AS decimal(28,0)))" for product in products)
        ).first()
    matrix = np.empty((len(terms), len(terms)), dtype=object)
    for (i, j), total in zip(pairs, sums):
        matrix[i, j] = matrix[j, i] = Fraction(total or 0)
    return matrix


def _compute_whitening_matrix(gram_matrix: np.ndarray) -> list[list[float]]:
    """Return uncorrelated linear combinations of the terms with mean 0 and sample variance 1.

    Uses Gram-Schmidt, starting from the constant term. Returns an empty list if the covariance matrix is singular;
    rational arithmetic makes that check exact.
    """
    count, basis = gram_matrix[0, 0], []
    for axis in np.eye(len(gram_matrix), dtype=object):
        for basis_vector, squared_norm in basis:
            axis = axis - basis_vector * (
                axis @ gram_matrix @ basis_vector / squared_norm
            )
        if (squared_norm := axis @ gram_matrix @ axis) == 0:
            return []
        basis.append((axis, squared_norm))
    return [
        [float(weight) / math.sqrt(squared_norm / (count - 1)) for weight in axis]
        for axis, squared_norm in basis[1:]
    ]
