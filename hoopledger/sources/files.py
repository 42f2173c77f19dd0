"""Table readers and helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopledger.schemas import Table


def table_path(data_dir: str, table: Table, file_format: str = "parquet") -> str:
    """Return the path of a table's file or folder, ``<name>.<format>``, under ``data_dir``."""
    return f"{data_dir}/{table.name}.{file_format}"


def read_table(
    spark: SparkSession, data_dir: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, as ``parquet`` or ``json`` lines."""
    return spark.read.load(
        table_path(data_dir, table, file_format),
        file_format,
        table.ddl,
        mode="FAILFAST",
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, file_format: str = "parquet"
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table, file_format) for table in tables]


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's report rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


class Folder:
    """A folder addressed by path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._here = self._hadoop_path(path)
        self._fs = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._visible())

    def last_name(self) -> str | None:
        """Return the last entry of ``names`` without transferring the full listing from the JVM."""
        entries = self._visible()
        return entries[-1].getPath().getName() if len(entries) else None

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._hadoop_path(self._here, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self._here, name)
        temp_path = self._hadoop_path(self._here, f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _visible(self) -> Sequence:
        """List the non-hidden entries, which Hadoop sorts by name."""
        return self._fs.globStatus(self._hadoop_path(self._here, "[!._]*"))


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._here)
        self._fs.deleteOnExit(self._here)

    def remove(self) -> None:
        self._fs.delete(self._here, True)
        self._fs.cancelDeleteOnExit(self._here)
