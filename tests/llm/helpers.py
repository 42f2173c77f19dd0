"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopledger.sources.files import create_report_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = "doc_id long, text string"
) -> DataFrame:
    return create_report_df(spark, rows, ddl)


def create_indexed_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns, all set to ``"mine"``, whose names collide with an operator's internal columns or need quoting."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*names, "row", "a.b", "back`tick"))
    )


def generate_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> str:
    """Generate a text of random pronounceable pseudo-words."""
    return " ".join(made_up_word(rng.randrange(vocabulary)) for _ in range(num_words))


def made_up_word(number: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu an".split()
    return "".join(syllables[int(digit, 16)] for digit in f"{number:02x}")


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(sql).fetchall()
