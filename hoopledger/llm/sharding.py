"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Groups that must stay together are ordered by hash. Greedy packing in that order checks whether a shard capacity is
feasible, and a binary search finds the minimum feasible capacity. Packing only needs the group boundaries near each
split point, so it reads a few pages of boundaries per shard, regardless of the number of groups. Documents are
shuffled once, to assign slots. Only built-in Spark functions are used.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hoopledger.llm.rows import text_byte_length, unwrap_rows, wrap_rows
from hoopledger.sources.scratch import IntermediateTables, materialize

RECORD_OVERHEAD_BYTES = 16

_GROUPS_PER_PAGE = 128
_BUCKETS_PER_PARTITION = 8
_MIN_ROWS_PER_SALT = 64


def assign_shards(docs: DataFrame, shards: int, group_col: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within a shard) to every row of ``docs``.

    A row's size is the UTF-8 length of its ``text`` (0 if null) plus 16 bytes. Rows with the same ``group_col`` value
    get adjacent slots in one shard; nulls form one group. No other split of the same ordering has a smaller
    largest shard. A group that is too large for any even split gets its own shard, and the remaining shards are
    balanced. Shards are empty only if there are fewer groups than shards.

    Duplicate rows and rows with a null ``doc_id`` each get their own slot. Empty input gives empty output. Existing
    columns with the output names are replaced. ``docs`` is read twice, so it must be deterministic.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    num_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows = wrap_rows(
        docs,
        key=xxhash64(group_col),
        salt=xxhash64("doc_id"),
        size=text_byte_length() + RECORD_OVERHEAD_BYTES,
    )
    rows = rows.withColumn("stretch", shiftright("key", 64 - num_buckets.bit_length()))

    with IntermediateTables(spark) as tables:
        row_metadata, row_metrics = tables.write_measured(rows.drop("row"))
        groups = row_metadata.groupBy("stretch", "key").agg(
            F.sum("size").alias("size"), count("*").alias("members")
        )
        group_offsets, group_metrics = tables.write_measured(
            _compute_byte_offsets(groups, row_metadata),
            total=F.max("end"),
            largest=F.max("size"),
        )
        boundary_keys = (
            _find_shard_boundaries(
                group_offsets,
                shards,
                group_metrics["rows"],
                group_metrics["total"],
                group_metrics["largest"],
            )
            if row_metrics["rows"]
            else []
        )

        # A skewed group has more than rows_per_salt rows, so there are fewer than num_buckets such groups.
        rows_per_salt = max(_MIN_ROWS_PER_SALT, row_metrics["rows"] // num_buckets + 1)
        num_salts = ceil(col("members") / rows_per_salt).alias("lanes")
        skewed_groups = materialize(
            group_offsets.select("key", num_salts).filter("lanes > 1")
        )
        slot_offsets = materialize(
            _compute_slot_offsets(
                _assign_buckets(row_metadata, boundary_keys, skewed_groups)
            )
        )

    index_in_bucket = (
        row_number().over(Window.partitionBy("cell").orderBy("key", "salt")) - 1
    )
    assigned = _assign_buckets(rows, boundary_keys, skewed_groups).join(
        broadcast(slot_offsets), "cell"
    )
    assigned = assigned.withColumns(
        {"shard": col("cell.shard"), "slot": col("first_slot") + index_in_bucket}
    )
    return unwrap_rows(assigned, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, as ``shard=N`` partitions with files in slot order.

    A large shard is written by multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_byte_offsets(groups: DataFrame, row_metadata: DataFrame) -> DataFrame:
    """Compute each group's ``start`` and ``end`` byte offsets: a running sum within its hash range (``stretch``), plus
    the total size of the preceding ranges. The number of ranges scales with the shuffle partition count.
    """
    range_sizes = row_metadata.groupBy("stretch").agg(F.sum("size").alias("size"))
    range_offsets = range_sizes.select(
        "stretch",
        (F.sum("size").over(Window.orderBy("stretch")) - col("size")).alias("base"),
    )
    end = col("base") + F.sum("size").over(Window.partitionBy("stretch").orderBy("key"))
    end_offsets = groups.join(broadcast(range_offsets), "stretch").select(
        "key", "members", "size", end.alias("end")
    )
    return end_offsets.withColumn("start", col("end") - col("size"))


def _find_shard_boundaries(
    group_offsets: DataFrame, shards: int, num_groups: int, total: int, largest: int
) -> list[int]:
    """Return the key of the last group in each shard."""
    packer = _GreedyShardPacker(
        group_offsets, shards, total, page_bytes=_GROUPS_PER_PAGE * total // num_groups
    )
    avg_shard_bytes = -(-total // shards)
    low, high = (
        (avg_shard_bytes, avg_shard_bytes + largest)
        if largest <= avg_shard_bytes
        else (1, 2 * avg_shard_bytes)
    )
    while low < high:
        capacity = (low + high) // 2
        low, high = (
            (low, capacity)
            if packer.ends(capacity)[-1] == total
            else (capacity + 1, high)
        )

    # Greedy packing may leave trailing shards empty. Reserving one group per later shard never increases the maximum.
    max_ends = sorted(
        row.end
        for row in group_offsets.select("end")
        .orderBy(desc("end"))
        .limit(shards)
        .collect()
    )
    ends = [min(end, limit) for end, limit in zip(packer.ends(low), max_ends)]
    return sorted(
        row.key
        for row in group_offsets.filter(col("end").isin(ends)).select("key").collect()
    )


class _GreedyShardPacker:
    """Fills shards sequentially, caching at most three pages of group boundaries per shard."""

    def __init__(
        self, group_offsets: DataFrame, shards: int, total: int, page_bytes: int
    ):
        self._shards = shards
        self._total = total
        self._page_bytes = page_bytes
        spanned_pages = expr(
            f"sequence(start div {page_bytes}, (`end` - 1) div {page_bytes})"
        )
        self._paged = group_offsets.select(
            explode(spanned_pages).alias("page"), "start", "end"
        )
        self._pages: dict[int, list[tuple[int, int]]] = {}

    def ends(self, capacity: int) -> list[int]:
        """Return each shard's end offset when filled up to ``capacity``, taking at least one group while any remain."""
        ends, position = [], 0
        for shard in range(self._shards):
            limit = position + capacity
            if limit >= self._total:
                position = self._total
            else:
                if limit // self._page_bytes not in self._pages:
                    self._fetch(
                        range(limit, self._total, capacity)[: self._shards - shard]
                    )
                start, end = self._group_at(limit)
                position = start if start > position else end
            ends.append(position)
        return ends

    def _group_at(self, offset: int) -> tuple[int, int]:
        page = self._pages[offset // self._page_bytes]
        return page[bisect_right(page, offset, key=lambda group: group[0]) - 1]

    def _fetch(self, expected_splits: Sequence[int]) -> None:
        page_ids = {
            offset // self._page_bytes + delta
            for offset in expected_splits
            for delta in (-1, 0, 1)
        }
        pages = defaultdict(list)
        for page, start, end in sorted(
            self._paged.filter(
                f"page IN ({_format_long_literals(sorted(page_ids))})"
            ).collect()
        ):
            pages[page].append((start, end))
        self._pages = dict(pages)


def _assign_buckets(
    rows: DataFrame, boundary_keys: list[int], skewed_groups: DataFrame
) -> DataFrame:
    """Add ``cell``, a task-sized bucket of consecutive slots: part of a hash range, or one salt of a skewed group."""
    bucket = struct(
        _count_below(boundary_keys, col("key")).alias("shard"),
        "stretch",
        when(col("lanes").isNotNull(), col("key")).alias("crowded_key"),
        pmod("salt", "lanes").alias("lane"),
    )
    return rows.join(broadcast(skewed_groups), "key", "left").withColumn("cell", bucket)


def _compute_slot_offsets(rows: DataFrame) -> DataFrame:
    running_count = F.sum("count").over(
        Window.partitionBy("cell.shard").orderBy("cell")
    )
    return (
        rows.groupBy("cell")
        .count()
        .select("cell", (running_count - col("count")).alias("first_slot"))
    )


def _count_below(sorted_values: list[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are less than ``value``, using binary search."""
    if not sorted_values:
        return lit(0)
    values_array = expr(f"array({_format_long_literals(sorted_values)})")
    strides = lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda idx, stride: when(
            get(values_array, idx + stride - 1) < value, idx + stride
        ).otherwise(idx),
    )


def _format_long_literals(numbers: Sequence[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)
