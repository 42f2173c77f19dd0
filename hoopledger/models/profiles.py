"""Player similarity search and clustering by playing style."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    expr,
    lit,
    stddev_samp,
    struct,
)

from hoopledger.operators.neighbours import CELL_SIZE, find_nearest_neighbours
from hoopledger.sources.scratch import materialize_with_metrics

PROFILE_STATS = ("points", "rebounds", "assists", "steals", "blocks", "turnovers")


def build_player_profiles(logs: DataFrame, min_games: int = 10) -> DataFrame:
    """Return ``player_id``, the count of complete ``games`` and a ``vector`` of six standardized per-game means."""
    player_means, metrics = materialize_with_metrics(
        logs.dropna(subset=PROFILE_STATS)
        .groupBy("player_id")
        .agg(
            count("*").alias("games"),
            *(avg(stat).alias(stat) for stat in PROFILE_STATS),
        )
        .filter(col("games") >= min_games),
        **{f"mean_{stat}": avg(stat) for stat in PROFILE_STATS},
        **{f"std_{stat}": stddev_samp(stat) for stat in PROFILE_STATS},
    )
    standardized = (
        (
            (col(stat) - metrics[f"mean_{stat}"]) / stddev
            if (stddev := metrics[f"std_{stat}"])
            else lit(0.0)
        )
        for stat in PROFILE_STATS
    )
    return player_means.select(
        "player_id", "games", array(*standardized).alias("vector")
    )


def find_similar_players(
    profiles: DataFrame, k: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each player's exact ``k`` nearest neighbours by profile distance."""
    points = profiles.selectExpr("player_id AS id", "vector")
    nearest = find_nearest_neighbours(points, len(PROFILE_STATS), k, cell_size)
    return nearest.toDF("player_id", "place", "similar_id", "distance")


def cluster_player_archetypes(
    profiles: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each player an ``archetype``, one of ``k`` k-means clusters numbered in ascending order of scoring."""
    if profiles.isEmpty():
        return profiles.select("player_id", "games", lit(0).alias("archetype"))
    features = profiles.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(features)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        assigned = _assign_nearest_centroid(profiles, centroids)
        cluster_ids, farthest = assigned.agg(
            collect_set("archetype"), F.max(struct("gap", "vector"))
        ).first()
        if len(cluster_ids) == k or farthest["gap"] == 0:
            return assigned.select("player_id", "games", "archetype")
        # k-means can leave clusters empty; reseed one with the player farthest from their centroid.
        centroids = sorted([*(centroids[i] for i in cluster_ids), farthest["vector"]])


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centroid's index as ``archetype`` and the squared distance to it as ``gap``."""
    sq_dists = (
        " + ".join(f"pow(vector[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid))
        for centroid in centroids
    )
    candidates = ", ".join(
        f"named_struct('gap', {sq_dist}, 'archetype', {i})"
        for i, sq_dist in enumerate(sq_dists)
    )
    return profiles.withColumn(
        "nearest", expr(f"array_min(array({candidates}))")
    ).select("*", "nearest.*")
