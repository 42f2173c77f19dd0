"""Keyed upserts in which a later row overwrites only some columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

# Sentinel ``first_turn`` for a key that was stored before it appeared in any batch. No sequence number is lower.
_MIN_SEQ = -(2**63)


def merge_changes(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str] = (),
    seq_history: DataFrame | None = None,
) -> DataFrame:
    """Return the result for each key of ``batch`` of upserting its rows into ``target`` in ``order_by`` order.

    ``update_cols`` come from the key's last row, even where null. The other columns are insert-only: they keep the
    target value or, for a new key, that of its first row. Only the key, ``update_cols`` and ``tracked_cols`` are read
    from ``target``, so any other retained target value appears as null. The result also has ``inserted``;
    ``previous``, a struct of the target values that were read; and ``changed``, false where the row is unchanged.

    ``seq_history`` makes the result independent of batch boundaries, provided ``order_by`` is a single bigint. It
    holds the per-key sequence numbers ``first_turn`` and ``last_turn`` returned by earlier calls. A late row older
    than ``last_turn`` then leaves ``update_cols`` unchanged, and one older than ``first_turn`` marks the key as
    ``restated`` and supplies the insert-only columns.

    Duplicate keys are collapsed by partial aggregation before the shuffle, however many there are.
    """
    insert_only_cols = [
        name for name in target.columns if name not in key and name not in update_cols
    ]
    seq = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    incoming = batch.groupBy(*key).agg(
        min_by(struct(*insert_only_cols), seq).alias("_first"),
        max_by(struct(*update_cols), seq).alias("_last"),
        F.min(seq).alias("first_turn"),
        F.max(seq).alias("last_turn"),
    )
    joined = incoming.join(
        target.select(*key, struct(*update_cols, *tracked_cols).alias("previous")),
        list(key),
        "left",
    )
    flags = {
        "inserted": "previous IS NULL",
        "restated": "false",
        "_superseded": "false",
    }
    seq_exprs = []
    if seq_history is not None:
        bounds = seq_history.groupBy(*key).agg(
            F.min("first_turn").alias("_since"), F.max("last_turn").alias("_until")
        )
        joined = joined.join(bounds, list(key), "left")
        flags["restated"] = "previous IS NOT NULL AND (first_turn < _since) IS TRUE"
        flags["_superseded"] = "previous IS NOT NULL AND (last_turn <= _until) IS TRUE"
        seq_exprs = [
            f"if(inserted OR _since IS NOT NULL, first_turn, {_MIN_SEQ}L) AS first_turn",
            "last_turn",
        ]

    def build_merge_expr(name: str) -> str:
        if name in key:
            return name
        if name in update_cols:
            return f"if(_superseded, previous.{name}, _last.{name}) AS {name}"
        return f"if(inserted OR restated, _first.{name}, {f'previous.{name}' if name in tracked_cols else 'NULL'}) AS {name}"

    has_changes = " OR ".join(
        f"previous.{name} IS DISTINCT FROM _last.{name}" for name in update_cols
    )
    return joined.selectExpr(
        "*", *(f"{condition} AS {name}" for name, condition in flags.items())
    ).selectExpr(
        *map(build_merge_expr, target.columns),
        "inserted",
        "restated",
        "previous",
        f"inserted OR restated OR NOT _superseded AND ({has_changes}) AS changed",
        *seq_exprs,
    )


def find_changed_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Return the key of each ``batch`` row that is new or differs in ``update_cols``. No other key can change."""
    before, after = (
        df.select(*key, struct(*update_cols).alias(name))
        for df, name in ((target, "_before"), (batch, "_after"))
    )
    return (
        after.join(before, list(key), "left")
        .filter("_before IS DISTINCT FROM _after")
        .select(*key)
    )


def revised(
    target: DataFrame, updates: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Apply ``updates`` to ``target`` and return all rows (``left``) or only the matched rows (``inner``).

    ``updates`` has one row per key, and its non-key columns are structs. The structs are applied in column order:
    the fields of each non-null struct overwrite the target columns of the same name.
    """
    exprs = {name: name for name in target.columns}
    for struct_col in updates.drop(*key).schema:
        for name in struct_col.dataType.names:
            exprs[name] = (
                f"if({struct_col.name} IS NULL, {exprs[name]}, {struct_col.name}.{name})"
            )
    return target.join(updates, list(key), how).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
