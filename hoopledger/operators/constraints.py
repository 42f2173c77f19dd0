"""Checks for primary-key, length and foreign-key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, isnotnull, lit, when

from hoopledger.functions.columns import any_null
from hoopledger.operators.lookup import lookup_join
from hoopledger.operators.skew import fits_broadcast
from hoopledger.sources.scratch import materialize


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with their ``problem`` and ``row_count``."""
    violation = when(any_null(key), "null_key").when(count("*") > 1, "duplicate")
    key_counts = df.groupBy(*key).agg(
        violation.alias("problem"), count("*").alias("row_count")
    )
    return key_counts.filter("problem IS NOT NULL")


def too_long(max_chars: Mapping[str, int]) -> Column:
    """Return a condition that is true where any column exceeds its limit in code points, otherwise false or null."""
    return expr(
        " OR ".join(
            f"char_length({name}) > {limit}" for name, limit in max_chars.items()
        )
    )


def find_length_violations(
    df: DataFrame, id_col: str, max_chars: Mapping[str, int]
) -> DataFrame:
    """Return ``record_id``, ``column_name``, ``char_count`` and ``max_chars`` for each value over its length limit."""
    stack_args = ", ".join(
        f"'{name}', char_length({name}), {limit}" for name, limit in max_chars.items()
    )
    unpivot_expr = (
        f"stack({len(max_chars)}, {stack_args}) AS (column_name, char_count, max_chars)"
    )
    lengths = df.filter(too_long(max_chars)).selectExpr(
        f"{id_col} AS record_id", unpivot_expr
    )
    return lengths.filter("char_count > max_chars")


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null ``key`` values missing from ``parent``, each with its ``row_count`` in ``child``."""
    key_counts = (
        child.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent.select(key).distinct(), key, "left_anti")


def flag_orphans(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    flag: str,
    spread_by: Sequence[str],
    ids: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag`` column, true where a non-null ``key`` is not in ``parent``. Parent keys must be unique.

    If the parent is too large to broadcast, the distinct ids are checked first. The few orphan keys can
    usually be broadcast instead, which avoids shuffling the child's wide rows. ``ids`` may supply the child's keys
    from a source that is cheaper to scan.
    """
    ids = child if ids is None else ids
    parent_keys = parent.select(key, lit(False).alias(flag))
    if fits_broadcast(parent_keys):
        flag_lookup = parent_keys
        default_flag = isnotnull(key)
    else:
        orphan_keys = find_orphan_keys(ids, parent, key).select(
            key, lit(True).alias(flag)
        )
        flag_lookup = materialize(orphan_keys)
        default_flag = lit(False)
    joined = lookup_join(
        child, flag_lookup, key, "left", spread_by=spread_by, skewed_like=ids
    )
    return joined.withColumn(flag, coalesce(flag, default_flag))
