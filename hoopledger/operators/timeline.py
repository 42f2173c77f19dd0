"""Ordered window functions that stay parallel when the partition key is skewed.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. A ``Timeline`` splits each skewed key
into consecutive slices and partitions by key and slice instead. Two things keep the results exact. Adjacent
slices overlap by a few rows, so bounded frames, ``lag`` and ``lead`` work across slice boundaries. Running
totals are offset by the totals of the preceding slices. The whole table is still shuffled and sorted once, and
without skewed keys the query plan is the same as for a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from hoopledger.operators.skew import collect_to_local_table, sample_for_skew

_MIN_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class Timeline:
    """Skew-aware window builder. Create one with ``of``, add columns, then call ``rows`` for the result."""

    _rows: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _maybe_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_cols: Sequence[str],
        order_by: Sequence[Column | str],
        before: int = 0,
        after: int = 0,
        estimated_rows: int | None = None,
    ) -> Timeline:
        """Prepare ``df`` for windows spanning, in total, up to ``before`` preceding and ``after`` following rows.

        The ``order_by`` columns sort ascending and must not tie within a key. ``df`` is sampled here, and counted
        unless ``estimated_rows`` is given, so it must be deterministic and should be cheap to read.
        """
        # Spark re-sorts for every window ordered by an expression, so project the expressions to columns first.
        order_cols = [
            column if isinstance(column, str) else f"_order{i}"
            for i, column in enumerate(order_by)
        ]
        df = df.withColumns(
            {
                name: column
                for name, column in zip(order_cols, order_by)
                if isinstance(column, Column)
            }
        )
        sort_key = struct(*order_cols)
        boundaries_df = _choose_slice_boundaries(
            df.select(*partition_cols, sort_key.alias("position")),
            partition_cols,
            before,
            after,
            estimated_rows,
        )
        if boundaries_df is None:
            return cls(df, partition_cols, order_cols)
        skewed_keys, boundary_counts = zip(
            *boundaries_df.select(partition_cols[0], size("_cuts")).collect()
        )
        sliced_df = _assign_slices(
            df.join(broadcast(boundaries_df), list(partition_cols), "left"),
            sort_key,
            max(boundary_counts),
        )
        return cls(
            sliced_df.select(*df.columns, "_home", "_slice"),
            partition_cols,
            order_cols,
            col(partition_cols[0]).isin(*skewed_keys),
        )

    @property
    def window(self) -> WindowSpec:
        """The window spec for ``lag``, ``lead`` and bounded row frames."""
        slice_cols = [] if self._maybe_cut is None else ["_slice"]
        return Window.partitionBy(*self._key, *slice_cols).orderBy(*self._order)

    def trailing(self, n: int) -> WindowSpec:
        """Return a window over the current row and the ``n - 1`` preceding rows."""
        return self.window.rowsBetween(1 - n, Window.currentRow)

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        """Add columns, which may reference ``window`` and previously added columns."""
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def with_trailing_means(
        self, mean_specs: Mapping[str, tuple[str, int]]
    ) -> Timeline:
        """For each ``name: (column, n)``, add the mean of the integer column over ``trailing(n)``, ignoring nulls.

        Spark recomputes a sliding frame's sum for every row. Subtracting two cumulative sums costs the same
        for any ``n``, and all columns share one ``lag``.
        """
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns, window_sizes = (
            dict.fromkeys(values) for values in zip(*mean_specs.values())
        )
        cumulative_totals = struct(
            *(
                F.sum(column).over(cumulative_window).alias(f"sum_{column}")
                for column in columns
            ),
            *(
                count(column).over(cumulative_window).alias(f"count_{column}")
                for column in columns
            ),
        )
        lagged_totals = {
            f"_before{n}": lag("_sums", n).over(self.window) for n in window_sizes
        }

        def build_frame_total_expr(field: str, n: int) -> str:
            return f"_sums.{field} - coalesce(_before{n}.{field}, 0)"

        mean_exprs = {
            name: F.expr(
                f"try_divide({build_frame_total_expr(f'sum_{column}', n)}, {build_frame_total_expr(f'count_{column}', n)})"
            )
            for name, (column, n) in mean_specs.items()
        }
        means_df = (
            self._rows.withColumn("_sums", cumulative_totals)
            .withColumns(lagged_totals)
            .withColumns(mean_exprs)
        )
        return replace(self, _rows=means_df.drop("_sums", *lagged_totals))

    def with_running_totals(self, exprs: dict[str, Column]) -> Timeline:
        """Add a running total per key for each named expression, up to and including the current row.

        Expressions must evaluate to non-null integers or decimals.
        """
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals_df = self._rows.withColumns(
            {name: F.sum(expr).over(cumulative_window) for name, expr in exprs.items()}
        )
        if self._maybe_cut is not None:
            offsets_df = self._carried_into_slices(
                self._rows.filter(self._maybe_cut).withColumns(exprs), list(exprs)
            )
            totals_df = (
                totals_df.join(broadcast(offsets_df), [*self._key, "_slice"], "left")
                .withColumns(
                    {
                        name: col(name) + coalesce(f"_carried.{name}", lit(0))
                        for name in exprs
                    }
                )
                .select(*totals_df.columns)
            )
        return replace(self, _rows=totals_df)

    def with_run_numbers(self, output_col: str, value_col: str) -> Timeline:
        """Number runs of consecutive rows with the same non-null ``value_col``, from 1. Needs one preceding row."""
        is_run_start = ~col(value_col).eqNullSafe(lag(value_col).over(self.window))
        return self.with_running_totals({output_col: is_run_start.cast("bigint")})

    def rows(self) -> DataFrame:
        """Return each input row exactly once, with the added columns."""
        deduplicated_df = (
            self._rows
            if self._maybe_cut is None
            else self._rows.filter("_home = _slice")
        )
        return deduplicated_df.drop(
            "_home",
            "_slice",
            *(name for name in self._order if name.startswith("_order")),
        )

    def _carried_into_slices(self, df: DataFrame, value_cols: list[str]) -> DataFrame:
        """Return offsets for each slice after the first: the totals preceding its first row, overlap row or not."""
        slice_totals_df = df.groupBy(*self._key, "_slice").agg(
            *(
                F.expr(f"sum(if(_home = _slice, {name}, 0)) AS _own_{name}")
                for name in value_cols
            ),
            *(
                F.expr(f"sum(if(_home < _slice, {name}, 0)) AS _borrowed_{name}")
                for name in value_cols
            ),
        )
        preceding_window = (
            Window.partitionBy(*self._key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_exprs = [
            (
                F.sum(f"_own_{name}").over(preceding_window) - col(f"_borrowed_{name}")
            ).alias(name)
            for name in value_cols
        ]
        return slice_totals_df.select(
            *self._key, "_slice", struct(*offset_exprs).alias("_carried")
        ).filter("_slice > 0")


def _choose_slice_boundaries(
    positions_df: DataFrame,
    partition_cols: Sequence[str],
    before: int,
    after: int,
    estimated_rows: int | None,
) -> DataFrame | None:
    """Return a sorted array of slice boundaries, ``_cuts``, for each skewed key, or None if there are no such keys.

    A boundary holds three sampled positions: the slice's ``start``, the position ``before`` samples earlier and the
    one ``after`` samples later. The sample is a subset of the data, so both overlaps hold enough rows for a frame.
    """
    samples_per_slice = max(_MIN_SAMPLES_PER_SLICE, 8 * (before + after))
    sample_df = sample_for_skew(positions_df, samples_per_slice, estimated_rows)
    if sample_df is None:
        return None
    rank = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("position")) - 1
    )
    slices_df = (
        sample_df.withColumn("slice", floor(rank / samples_per_slice))
        .groupBy(*partition_cols, "slice")
        .agg(sort_array(collect_list("position")).alias("sampled"))
        .filter((col("slice") > 0) & (size("sampled") > samples_per_slice // 2))
    )
    boundary = struct(
        get("sampled", before).alias("start"),
        get("sampled", 0).alias("borrow_from"),
        get("sampled", before + after).alias("lend_until"),
    )
    return collect_to_local_table(
        slices_df.groupBy(*partition_cols).agg(
            sort_array(collect_list(boundary)).alias("_cuts")
        )
    )


def _assign_slices(df: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Find each row's ``_home`` slice by binary search, and replicate the row to every ``_slice`` that needs it."""
    df = df.withColumns({"_position": sort_key, "_home": lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        boundary_reached = f"get(_cuts, _home + {step - 1}).start <= _position"
        df = df.withColumn(
            "_home", F.expr(f"_home + if({boundary_reached}, {step}, 0)")
        )
    first_slice = "_home - if(_position < get(_cuts, _home - 1).lend_until, 1, 0)"
    last_slice = "_home + if(_position >= get(_cuts, _home).borrow_from, 1, 0)"
    return df.withColumn(
        "_slice", F.expr(f"explode(sequence({first_slice}, {last_slice}))")
    )
