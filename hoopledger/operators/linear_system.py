"""Sparse symmetric positive-definite systems, solved by conjugate gradients on DataFrames."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hoopledger.operators.lookup import HotKeySalter
from hoopledger.operators.skew import fits_broadcast
from hoopledger.sources.scratch import IntermediateTables, materialize

# Maps a vector of ``node, value`` rows to the product's ``node, value`` terms, which the caller must sum by node.
LinearOperator = Callable[[DataFrame], DataFrame]

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "direction_image")


@contextmanager
def sparse_matrix(entries: DataFrame, nodes: DataFrame) -> Iterator[LinearOperator]:
    """Yield a matrix-vector product operator for a materialized table of (row, column, weight) entries.

    ``nodes`` is a materialized table with one row per matrix column, so it bounds the size of any vector.
    Vectors are broadcast if ``nodes`` fits the broadcast threshold. Otherwise the matrix is salted, partitioned and
    cached until the context exits. Either way, repeated multiplications shuffle only the vectors.
    """
    entries, terms = entries.toDF("row", "node", "weight"), (
        "row AS node",
        "weight * value AS value",
    )
    if fits_broadcast(nodes):
        yield lambda vector: entries.join(broadcast(vector), "node").selectExpr(*terms)
        return
    salter = HotKeySalter.plan(entries, ["node"])
    salted = (
        salter.deal(entries, ["row"])
        .repartition(*salter.salted_key)
        .sortWithinPartitions(*salter.salted_key)
    )
    try:
        salted.persist().count()
        yield lambda vector: salter.join(salted, vector, "inner").selectExpr(*terms)
    finally:
        salted.unpersist()


def solve(
    equations: DataFrame,
    coupling: LinearOperator,
    max_residual: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve ``diagonal * x + coupling(x) = rhs`` for x, with every absolute residual at most ``max_residual``.

    ``equations`` has one ``node, diagonal, rhs`` row per unknown, and the result has one ``node, value`` row for each.

    Uses the diagonally preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), whose two inner
    products can be computed together. Each iteration therefore needs one multiplication and one write, and only
    three scalars are collected to the driver. Raises ``ArithmeticError`` if it does not converge in ``max_steps``.
    """
    with IntermediateTables(equations.sparkSession) as tables:
        return materialize(
            _iterate(tables, equations, coupling, max_residual, max_steps)
        )


def _iterate(
    tables: IntermediateTables,
    equations: DataFrame,
    coupling: LinearOperator,
    max_residual: float,
    max_steps: int,
) -> DataFrame:
    state = equations.selectExpr(
        "node",
        "double(diagonal) AS diagonal",
        "0D AS solution",
        "double(rhs) AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    alpha = 1.0
    previous_norm = float("inf")
    stale_tables = []
    for _ in range(max_steps):
        state, metrics = tables.write_measured(
            _add_matvec_product(state, coupling),
            worst=expr("coalesce(max(abs(residual)), 0D)"),
            norm=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum(image * residual / diagonal)"),
        )
        tables.release(*stale_tables)
        stale_tables = [state]
        if metrics["worst"] <= max_residual:
            return state.selectExpr("node", "solution AS value")
        beta = metrics["norm"] / previous_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        previous_norm = metrics["norm"]
        direction = f"residual / diagonal + {beta!r}D * direction"
        direction_image = f"image + {beta!r}D * direction_image"
        state = state.selectExpr(
            "node",
            "diagonal",
            f"solution + {alpha!r}D * ({direction}) AS solution",
            f"residual - {alpha!r}D * ({direction_image}) AS residual",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )
    raise ArithmeticError(
        f"No convergence in {max_steps} steps; the largest residual is {metrics['worst']}."
    )


def _add_matvec_product(state: DataFrame, coupling: LinearOperator) -> DataFrame:
    """Add ``image``, the product of the full matrix and the preconditioned residual."""
    coupling_terms = coupling(
        state.selectExpr("node", "residual / diagonal AS value")
    ).toDF("node", "image")
    terms = state.selectExpr("*", "residual AS image").unionByName(
        coupling_terms, allowMissingColumns=True
    )
    return terms.groupBy("node").agg(
        *(expr(f"sum({name}) AS {name}") for name in (*_STATE_COLUMNS, "image"))
    )
