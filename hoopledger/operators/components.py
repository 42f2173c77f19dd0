"""Connected components of an undirected graph, computed by iterative contraction.

In each pass, every task runs union-find on its partition and picks one root per local component. Where tasks assign
different roots to a node, those roots form the edges of the next, much smaller graph. Edges are range-partitioned,
so a high-degree node is spread over many tasks. Roots are chosen by a hash that is reseeded in every pass, so a long
chain shrinks geometrically regardless of the order of its ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopledger.operators.lookup import lookup_join
from hoopledger.session import pickle_module_by_value
from hoopledger.sources.scratch import materialize, materialize_with_metrics

pickle_module_by_value(__name__)

# Bounds a task's memory: about two million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 200
# A task with few edges can contract very little, so the partition count is reduced as the graph shrinks.
MIN_EDGES_PER_TASK = 4_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its lowest node id) and ``size`` for each node of a two-column bigint edge list.

    A self-loop keeps an otherwise isolated node in the result.
    """
    labels = _label_nodes(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label", "inner", spread_by=["node"]).drop(
        "label"
    )


def split_by_component_size(
    edges: DataFrame, src_col: str, dst_col: str, max_nodes: int, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``edges`` into the rows of components that fit in one task and the rows of oversized components.

    The first result has an added ``component`` column to group by. The second is None if every component fits.
    """
    labels = _label_nodes(edges.select(src_col, dst_col)).toDF(src_col, "component")
    sizes = (
        labels.join(
            edges.groupBy(src_col).agg(F.count("*").alias("edges")), src_col, "left"
        )
        .groupBy("component")
        .agg(
            ((F.count("*") > max_nodes) | (F.sum("edges") > max_edges)).alias(
                "oversized"
            )
        )
    )
    oversized, metrics = materialize_with_metrics(
        sizes.filter("oversized").select("component")
    )
    labelled = lookup_join(edges, labels, src_col, "inner", spread_by=edges.columns)
    if not metrics["rows"]:
        return labelled, None
    labelled = materialize(labelled)
    small, large = (
        lookup_join(labelled, oversized, "component", how, spread_by=edges.columns)
        for how in ("left_anti", "left_semi")
    )
    return small, large.drop("component")


def _label_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``label``, an arbitrary representative node shared by the whole component."""
    undirected = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    remaining, metrics = materialize_with_metrics(undirected.distinct())
    labels_by_pass = []
    for seed in count():
        partitioned = remaining.repartitionByRange("a", "b").coalesce(
            metrics["rows"] // MIN_EDGES_PER_TASK + 1
        )
        roots = materialize(
            partitioned.mapInPandas(
                partial(_find_local_roots, seed), "node bigint, root bigint"
            )
        )
        labels_by_pass.append(roots.groupBy("node").agg(F.min("root").alias("label")))
        conflicts = roots.join(labels_by_pass[-1], "node").filter("root != label")
        remaining, metrics = materialize_with_metrics(
            conflicts.selectExpr("root AS a", "label AS b").distinct()
        )
        if not metrics["rows"]:
            break

    labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        merged = lookup_join(
            pass_labels,
            labels.toDF("label", "merged_into"),
            "label",
            "left",
            spread_by=["node"],
        )
        labels = materialize(
            merged.selectExpr("node", "coalesce(merged_into, label) AS label")
        )
    return labels


def _find_local_roots(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = np.concatenate([batch.to_numpy() for batch in chunk])
        nodes = pd.unique(edges.ravel())
        nodes = nodes[
            np.argsort(pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)))
        ]
        edges = pd.Index(nodes).get_indexer(edges.ravel()).reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
        yield pd.DataFrame({"node": nodes, "root": nodes[parent]})
