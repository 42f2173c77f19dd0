"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old table before the new one exists. Jobs therefore only write new
folders, then commit by adding a small JSON manifest that lists the folders of every table. Readers use the latest
manifest, so they never see a partial write, and a failed job leaves the store unchanged. The manifest also holds
the jobs' progress markers, which makes restarts and replayed batches safe.

A store supports one writer at a time and never deletes data. ``Store.unused_folders`` lists the folders that a
retention job may remove once no reader needs them.
"""

from __future__ import annotations

import copy
import hashlib
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, desc, isnotnull, lit

from hoopledger.operators.merge import revised
from hoopledger.operators.ranking import top_n_per_key
from hoopledger.operators.sieve import (
    can_broadcast_keys,
    can_broadcast_bloom_filter,
    split_by_bloom_filter,
    apply_bloom_filter,
    bloom_filter_join,
)
from hoopledger.schemas import Table
from hoopledger.sources.files import Folder
from hoopledger.sources.scratch import observe_metrics, create_scratch_folder

log = logging.getLogger(__name__)

# A table is compacted when it has more than MAX_FOLDERS folders, or when its patched keys are too many to
# broadcast and also exceed _MAX_PATCH_RATIO of its base row count.
MAX_FOLDERS = 32
_MAX_PATCH_RATIO = 0.25

# Parquet skips data at page level, so use small pages for clustered tables.
_CLUSTERED_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class Store:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, self.path("commits"))

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self, self._latest()[1])

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes atomically when the block exits, or commit nothing if it raises."""
        version, previous_state = self._latest()
        state = copy.deepcopy(previous_state)
        yield Transaction(self, state)
        if state != previous_state:
            self._commits.add_json(f"{version + 1:010d}.json", state)

    def draft(self, name: str) -> Store:
        """Return a nested store for staging and validating tables before ``Transaction.adopt`` publishes them."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"{name!r} cannot name a folder; use letters, digits, dots, dashes and underscores."
            )
        return Store(self.spark, self.path(f"drafts/{name}"))

    def unused_folders(self) -> list[str]:
        """List the table folders, drafts and call journals that the latest commit does not reference.

        This includes folders that a running job is still using.
        """
        layouts = self._latest()[1]["tables"].values()
        referenced = {
            "/".join(folder.split("/")[:2])
            for layout in layouts
            for folder in [*layout["base"], *layout["patches"]]
        }
        subdirs = ("calls", "drafts", "tables")
        existing = (
            f"{subdir}/{name}"
            for subdir in subdirs
            for name in Folder(self.spark, self.path(subdir)).names()
        )
        return [self.path(folder) for folder in existing if folder not in referenced]

    def _latest(self) -> tuple[int, dict]:
        name = self._commits.last_name()
        if name is None:
            return 0, {"tables": {}, "marks": {}}
        return int(name.removesuffix(".json")), self._commits.read_json(name)


class Snapshot:
    """A point-in-time view of a store. Tables are merged on read: later ``patches`` override ``base`` rows by key."""

    def __init__(self, store: Store, state: dict):
        self.store = store
        self.spark = store.spark
        self.marks = state["marks"]
        self._tables = state["tables"]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders, relative to the store's root."""
        layout = self._layout(table)
        return [*layout["base"], *layout["patches"]]

    def version(self, table: Table) -> str:
        """Return a hash that changes whenever the table does."""
        return hashlib.sha256(" ".join(self.folders(table)).encode()).hexdigest()

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no rows or does not exist."""
        return not self.has(table) or not any(self._layout(table)["base"].values())

    def rows_written(self, table: Table) -> int:
        """Return an upper bound on the row count using only metadata. Patched rows are counted more than once."""
        return sum(
            row_count
            for folders in self._layout(table).values()
            for row_count in folders.values()
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table with its patches applied. Raise ``LookupError`` if it does not exist."""
        layout = self._layout(table)
        df = self._scan(table, layout["base"])
        if self.is_empty(table):
            # limit(0) tells the optimizer that the table is empty, so it can be eliminated from joins.
            return df.limit(0)
        if patches := layout["patches"]:
            latest = patch_rows = self._scan(table, patches)
            if len(patches) > 1:
                patch_dfs = (
                    self._scan(table, [path]).withColumn("_patch", lit(i))
                    for i, path in enumerate(patches)
                )
                latest = top_n_per_key(
                    reduce(DataFrame.union, patch_dfs), table.key, [desc("_patch")]
                )
            patch_keys = patch_rows.select(*table.key)
            unchanged = bloom_filter_join(
                df, patch_keys, table.key, "left_anti", self._rows_in(table, "patches")
            )
            df = latest.drop("_patch", "place").unionByName(unchanged)
        return (
            df.filter(isnotnull(table.removed_if_null)) if table.removed_if_null else df
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else _create_empty_df(self.spark, table).limit(0)
        )

    def _rows_in(self, table: Table, layer: str) -> int:
        return sum(self._layout(table)[layer].values())

    def _patches_fit(self, table: Table, num_extra_rows: int = 0) -> bool:
        num_rows = self._rows_in(table, "patches") + num_extra_rows
        within_ratio = num_rows <= _MAX_PATCH_RATIO * self._rows_in(table, "base")
        return can_broadcast_keys(self.spark, num_rows) or (
            within_ratio and can_broadcast_bloom_filter(self.spark, num_rows)
        )

    def _layout(self, table: Table) -> dict[str, dict[str, int]]:
        if not self.has(table):
            raise LookupError(
                f"The store at {self.store.root} has no table {table.name}."
            )
        return self._tables[table.name]

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(*map(self.store.path, folders))


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes.

    ``replace``, ``append`` and ``upsert`` return write metrics: the ``rows`` count and any aggregates passed by
    keyword. Different tables may be written from different threads.
    """

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.truncate(table)

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, creating it if needed."""
        self.replace(table, _create_empty_df(self.spark, table))

    def drop(self, table: Table) -> None:
        """Remove the table from the manifest if it exists."""
        self._tables.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame, **metric_exprs: Column) -> dict:
        """Overwrite the table with ``df``, which may read from the same table and may have extra columns."""
        folder, metrics = self._write(table, df, metric_exprs)
        self._tables[table.name] = {"base": {folder: metrics["rows"]}, "patches": {}}
        return metrics

    def append(self, table: Table, df: DataFrame, **metric_exprs: Column) -> dict:
        """Append rows. Their keys must not already exist in the table."""
        if not self.has(table):
            return self.replace(table, df, **metric_exprs)
        folder, metrics = self._write(table, df, metric_exprs)
        self._register(table, "base", folder, metrics["rows"])
        self._compact_if_due(table)
        return metrics

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        new: str | None = None,
        **metric_exprs: Column,
    ) -> dict:
        """Insert or replace rows by key, writing only those rows. Keys in ``df`` must be unique.

        Updates are written as a patch, which adds a join to reads until the table is compacted.
        ``new`` optionally names a boolean column that flags rows with new keys, which are appended instead.
        """
        if self.is_empty(table):
            return self.append(table, df, **metric_exprs)
        if new is None:
            folder, metrics = self._write(table, df, metric_exprs)
            self._register(table, "patches", folder, metrics["rows"])
        else:
            folder, metrics = self._write(
                table, df, {**metric_exprs, "new": count_if(new)}, [new]
            )
            self._register(table, "base", f"{folder}/{new}=true", metrics["new"])
            self._register(
                table,
                "patches",
                f"{folder}/{new}=false",
                metrics["rows"] - metrics["new"],
            )
        self._compact_if_due(table)
        return metrics

    def merge(
        self,
        table: Table,
        inserts: DataFrame,
        updates: DataFrame,
        max_updates: int,
        predicate: Column,
    ) -> None:
        """Insert rows with new keys, and update a subset of columns in at most ``max_updates`` existing rows.

        ``updates`` must be in the format that ``revised`` expects, and all its rows must satisfy ``predicate``. The
        table is rewritten if the updates do not fit in a patch. In both cases, existing rows excluded by the Bloom
        filter (see ``split_by_bloom_filter``) are not shuffled.
        """
        inserts = inserts.select(*table.columns)
        if not max_updates:
            self.append(table, inserts)
        elif self._patches_fit(table, max_updates):
            candidates = apply_bloom_filter(
                self.read(table).filter(predicate),
                updates.select(*table.key),
                max_updates,
            )
            patch = revised(candidates, updates, table.key, "inner").withColumn(
                "inserted", lit(False)
            )
            self.upsert(
                table,
                patch.unionByName(inserts.withColumn("inserted", lit(True))),
                new="inserted",
            )
        else:
            candidates, unchanged = split_by_bloom_filter(
                self.read(table), updates.select(*table.key), max_updates
            )
            merged = revised(candidates, updates, table.key, "left").unionByName(
                unchanged
            )
            self.replace(table, merged.unionByName(inserts))

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single plain Parquet folder, using at most one shuffle."""
        if len(self.folders(table)) > 1:
            df = self.read(table)
            can_broadcast = can_broadcast_keys(
                self.spark, self._rows_in(table, "patches")
            )
            self.replace(table, cluster_by_range(df, table) if can_broadcast else df)

    def adopt(self, draft: Store) -> None:
        """Publish every table from one of this store's drafts without copying data."""
        prefix = draft.root.removeprefix(f"{self.store.root}/")
        for name, layout in draft.snapshot()._tables.items():
            self._tables[name] = {
                layer: {
                    f"{prefix}/{folder}": row_count
                    for folder, row_count in folders.items()
                }
                for layer, folders in layout.items()
            }

    def _compact_if_due(self, table: Table) -> None:
        if len(self.folders(table)) > MAX_FOLDERS or not self._patches_fit(table):
            self.compact(table)

    def _register(self, table: Table, layer: str, folder: str, rows: int) -> None:
        if rows:
            if self.is_empty(table):
                self._layout(table)["base"].clear()
            self._layout(table)[layer][folder] = rows

    def _write(
        self,
        table: Table,
        df: DataFrame,
        metric_exprs: dict[str, Column],
        partition_by: Sequence[str] = (),
    ) -> tuple[str, dict]:
        folder = f"tables/{table.name}-{uuid.uuid4().hex}"
        rows, observation = observe_metrics(df, **metric_exprs)
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.types.items()
        )
        rows = rows.selectExpr(*cast_exprs, *partition_by)
        if table.clustered_by:
            writer = rows.sortWithinPartitions(
                *partition_by, *table.clustered_by
            ).write.options(**_CLUSTERED_PARQUET_OPTIONS)
        else:
            writer = rows.write
        writer.parquet(
            self.store.path(folder),
            partitionBy=partition_by or None,
            compression="zstd",
        )
        metrics = observation.get
        log.info("Wrote %s to %s", metrics, table.name)
        return folder, metrics


def cluster_by_range(rows: DataFrame, table: Table) -> DataFrame:
    """Range-partition by ``clustered_by`` so each file covers its own range. Including the key splits skewed values."""
    return (
        rows.repartitionByRange(*dict.fromkeys(table.clustered_by + table.key))
        if table.clustered_by
        else rows
    )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store that lasts as long as the application, for dry runs that leave real tables unchanged."""
    return Store(spark, create_scratch_folder(spark, "store"))


def _create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.types.items())
    )
