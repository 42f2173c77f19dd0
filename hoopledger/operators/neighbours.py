"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

The space is partitioned into cells with roughly equal point counts, one axis at a time, as in a k-d tree. Each point
is first queried against its own cell. The k-th distance found there is an upper bound on the distance to its true
neighbours, so only the other cells within that radius need to be searched.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    get,
    inline,
    percentile_approx,
    posexplode,
    size,
    sort_array,
)

from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.session import pickle_module_by_value
from hoopledger.sources.scratch import materialize, materialize_with_metrics

pickle_module_by_value(__name__)

CELL_SIZE = 1024
_QUERY_BATCH_SIZE = 256

# Maximum jitter added when assigning points to cells, so that a split can separate equal coordinates.
_JITTER = 1e-9


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """``id, place, neighbour, distance`` for rows ``id bigint, vector array<double>``; the lower id wins a tie."""
    # Among duplicate points, only the k + 1 lowest ids can be a nearest neighbour of any point.
    candidates, metrics = materialize_with_metrics(
        top_n_per_key(points, ["vector"], ["id"], k + 1).drop("place")
    )
    indexed, tree = _build_cells(
        candidates, _compute_fan_outs(metrics["rows"] / cell_size, dimensions)
    )

    local_knn = materialize(
        _search_cells(indexed.selectExpr("*", "true AS resides", "true AS seeks"), k)
    )
    queries = _find_candidate_cells(local_knn, tree, k).selectExpr(
        "*", "false AS resides", "true AS seeks"
    )
    cross_cell_knn = _search_cells(
        queries.unionByName(
            indexed.selectExpr("*", "true AS resides", "false AS seeks")
        ),
        k,
    )
    pairs = local_knn.union(cross_cell_knn).select(
        "id", inline(arrays_zip("neighbour", "distance"))
    )
    nearest = top_n_per_key(
        pairs.filter(col("distance") < math.inf), ["id"], ["distance", "neighbour"], k
    )
    return nearest.select("id", "place", "neighbour", "distance").union(
        _find_duplicate_neighbours(points, candidates, k)
    )


def _compute_fan_outs(n_cells: float, dimensions: int) -> list[int]:
    """Return the number of partitions along each successive axis needed for at least ``n_cells`` cells."""
    levels = min(dimensions, math.ceil(math.log(max(n_cells, 1), 4)))
    fan_outs = []
    for levels_left in range(levels, 0, -1):
        fan_outs.append(max(2, math.ceil(n_cells ** (1 / levels_left))))
        n_cells /= fan_outs[-1]
    return fan_outs


def _build_cells(
    points: DataFrame, fan_outs: list[int]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell``, and one table per axis of each cell's split points (``cuts``)."""
    indexed = points.selectExpr("0L AS cell", "id", "vector")
    tree = []
    for axis, fan_out in enumerate(fan_outs):
        position = f"vector[{axis}] + xxhash64(id, {axis}) * {_JITTER / 2**63!r}D"
        quantiles = percentile_approx(
            expr(position), [i / fan_out for i in range(1, fan_out)], 50 * fan_out
        )
        tree.append(materialize(indexed.groupBy("cell").agg(quantiles.alias("cuts"))))
        indexed = lookup_join(
            indexed, tree[-1], "cell", "inner", spread_by=["id"]
        ).selectExpr(
            f"cell * {fan_out} + array_size(filter(cuts, cut -> cut < {position})) AS cell",
            "id",
            "vector",
        )
    return indexed, tree


def _find_candidate_cells(
    local_knn: DataFrame, tree: list[DataFrame], k: int
) -> DataFrame:
    """Return a ``cell, id, vector`` row for each other cell within the k-th distance found in a point's own cell."""
    queries = local_knn.selectExpr(
        "0L AS cell",
        "cell AS home",
        "id",
        "vector",
        f"pow(distance[{k - 1}] + {len(tree) * 2 * _JITTER}D, 2) AS reach",
    )
    for axis, splits in enumerate(tree):
        axis_distance = f"greatest(get(cuts, part - 1) - vector[{axis}], vector[{axis}] - get(cuts, part), 0D)"
        queries = (
            lookup_join(queries, splits, "cell", "inner", spread_by=["id"])
            .withColumn("part", expr("explode(sequence(0, array_size(cuts)))"))
            .selectExpr(
                "cell * (array_size(cuts) + 1) + part AS cell",
                "home",
                "id",
                "vector",
                f"reach - pow({axis_distance}, 2) AS reach",
            )
            .filter("reach >= 0")
        )
    return queries.filter("cell != home").select("cell", "id", "vector")


def _find_duplicate_neighbours(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the neighbours of duplicates excluded from the search: the ``k`` lowest ids with the same vector."""
    ids_by_vector = candidates.groupBy("vector").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    return (
        lookup_join(
            points,
            ids_by_vector.filter(size("ids") > k),
            "vector",
            "inner",
            spread_by=["id"],
        )
        .filter(col("id") > get("ids", k))
        .select("id", posexplode(F.slice("ids", 1, k)))
        .selectExpr("id", "pos + 1 AS place", "col AS neighbour", "0D AS distance")
    )


def _search_cells(df: DataFrame, k: int) -> DataFrame:
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(cell, k)

    schema = "cell bigint, id bigint, vector array<double>, neighbour array<bigint>, distance array<double>"
    return df.groupBy("cell").applyInPandas(search, schema)


def _search_cell(points: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each query point's ``k`` nearest other points in the cell, padded with infinite distances if too few."""
    indexed = points[points["resides"]].sort_values("id")
    queries = points[points["seeks"]]
    if indexed.empty or queries.empty:
        return pd.DataFrame()
    ids = indexed["id"].to_numpy()
    axes = np.stack(indexed["vector"], axis=1)
    neighbours, distances = [], []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.iloc[start : start + _QUERY_BATCH_SIZE]
        sq_dists = sum(
            (coords[:, None] - axis) ** 2
            for coords, axis in zip(np.stack(batch["vector"], axis=1), axes)
        )
        sq_dists[batch["id"].to_numpy()[:, None] == ids] = np.inf
        row_indices = np.arange(len(batch))
        nearest_indices = []
        nearest_sq_dists = []
        for _ in range(k):
            nearest_indices.append(sq_dists.argmin(axis=1))
            nearest_sq_dists.append(sq_dists[row_indices, nearest_indices[-1]])
            sq_dists[row_indices, nearest_indices[-1]] = np.inf
        neighbours.extend(ids[np.column_stack(nearest_indices)])
        distances.extend(np.sqrt(np.column_stack(nearest_sq_dists)))
    return queries[["cell", "id", "vector"]].assign(
        neighbour=neighbours, distance=distances
    )
