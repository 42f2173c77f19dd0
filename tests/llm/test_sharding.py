import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from hoopledger.llm import queries, sharding
from hoopledger.llm.sharding import assign_shards, write_shards
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    documents,
    create_indexed_documents,
    with_conflicting_columns,
)


def optimal_max_shard_size(sizes, num_shards):
    """Minimise the largest shard size over all contiguous partitions using dynamic programming."""

    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve(0, num_shards)


def collect_in_slot_order(sharded):
    rows = sorted(
        sharded.withColumn("hash", xxhash64("text")).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    text_runs = [
        text for (_, text), _ in groupby(rows, lambda row: (row.shard, row.text))
    ]
    assert len(text_runs) == len(set(text_runs))
    return rows


def totals(rows, key):
    size_by_key = Counter()
    for row in rows:
        size_by_key[row[key]] += row["size"]
    return [size for _, size in sorted(size_by_key.items())]


@pytest.mark.parametrize("seed, shards", [(1, 2), (2, 7), (3, 13)])
def test_max_shard_size_is_optimal_over_contiguous_partitions(
    spark, monkeypatch, seed, shards
):
    monkeypatch.setattr(sharding, "_GROUPS_PER_PAGE", 2)
    rng = random.Random(seed)
    texts = [f"{n} " + "é" * int(rng.paretovariate(1.5) * 20) for n in range(110)]
    rows = collect_in_slot_order(
        assign_shards(
            create_indexed_documents(spark, texts + rng.choices(texts, k=40)), shards
        )
    )

    shards_in_hash_order = [row.shard for row in sorted(rows, key=lambda row: row.hash)]
    assert shards_in_hash_order == sorted(shards_in_hash_order) and set(
        shards_in_hash_order
    ) == set(range(shards))
    assert max(totals(rows, "shard")) == optimal_max_shard_size(
        totals(rows, "hash"), shards
    )


def test_hot_key_gets_own_shard_and_other_shards_are_balanced(spark):
    rows = collect_in_slot_order(
        assign_shards(
            create_indexed_documents(
                spark, ["same"] * 900 + [f"{n:04}" for n in range(900)]
            ),
            10,
        )
    )
    *other_sizes, hot_shard_size = sorted(totals(rows, "shard"))
    assert (
        hot_shard_size == 900 * 20
        and len(other_sizes) == 9
        and max(other_sizes) <= 113 * 20
    )


def test_uses_all_shards_even_when_fewer_suffice(spark):
    rows = collect_in_slot_order(
        assign_shards(
            create_indexed_documents(spark, [f"{n:02}" for n in range(11)]), 10
        )
    )
    assert sorted(totals(rows, "shard")) == [18] * 9 + [36]


def test_assigns_slots_to_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "a"),
        (4, "b"),
        (4, "b"),
        (5, "x" * 2_000_000),
    ]
    rows = collect_in_slot_order(
        assign_shards(
            with_conflicting_columns(
                documents(spark, edge_cases), "Shard", "key", "cell"
            ),
            8,
        )
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_cases)
    assert sorted(totals(rows, "shard")) == [16, 17, 32, 34, 2_000_016]
    assert {(row.key, row.cell, row["a.b"], "Shard" in row) for row in rows} == {
        ("mine", "mine", "mine", False)
    }


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_indexed_documents(spark, []), 4).collect() == []


def test_slot_assignment_ignores_input_partitioning_and_uses_no_python_udfs(spark):
    docs = create_indexed_documents(spark, [str(n % 70) for n in range(200)])
    sharded = assign_shards(docs.repartition(5), 3)
    assert collect_sorted_rows(sharded) == collect_sorted_rows(
        assign_shards(docs.coalesce(1), 3)
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(sharded))


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        create_indexed_documents(spark, [f"text {n}" for n in range(90)]), 3
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written_texts = [
        text
        for file in sorted(tmp_path.rglob("*.parquet"))
        for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_texts == [row.text for row in collect_in_slot_order(sharded)]


def test_sample_corpus_is_split_into_forty_shards(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.minimax_shards(spark, sample_dir).collect()
    expected = {
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert (
        len(rows) == len(texts)
        and {(row.doc_id, row["size"], row.text_crc32) for row in rows} == expected
    )
    sizes = totals(rows, "shard")
    assert len(sizes) == 40 and sorted(sizes)[-3] < 1.25 * sum(sizes) / 40
