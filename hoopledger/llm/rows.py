"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64


def wrap_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with the added ``helper_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_columns``, which replace input columns of the same name."""
    passthrough_columns = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return wrapped_df.select(
        *(col("row").getField(name).alias(name) for name in passthrough_columns),
        *added_columns,
    )


def document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate or null ids. Null struct fields still match."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def text_byte_length() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("long")
