"""Count 64-bit keys, such as hashed n-grams, across a corpus and join the counts back to the documents.

One row per occurrence would be several times larger than the corpus. Instead, documents are tokenized once into
*blocks* of bounded size, and the key space is range-partitioned into *shards* of bounded size. A block sends each
shard one row with its distinct keys for that shard, and receives one row with their counts. Each key is shuffled once
per block regardless of its frequency, so there are no hot keys. Neither keys nor counts are broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size
from pyspark.sql.types import StructType

from hoopledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    lookup_sorted,
    run_offsets,
    text_slices,
    unpack,
)
from hoopledger.llm.words import tokenize_whitespace
from hoopledger.sources.scratch import IntermediateTables

BLOCK_BYTES = 6_000_000
KEYS_PER_SHARD = 2_000_000
SPECTRUM_LENGTH = 16
# Each count takes one byte in `small`. Counts of 255 or more get an escape value there and are stored in `large`.
_COUNTS = "counts struct<small binary, large binary>"
_ESCAPE = 255
COUNT_PAGES_SCHEMA = (
    f"shard long, keys binary, {_COUNTS}, entries long, spectrum array<long>"
)

# Rows can be several megabytes, so keep row groups small and check their size after every row.
WIDE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Process shards in this many rounds to reduce the peak disk usage of shuffle files.
_ROUNDS = 2
_KEYS_PER_PAGE = 1 << 16
_RESPONSE_SCHEMA = f"block long, shard long, {_COUNTS}"
# A row number packs the partition ID, the block index within the partition, and the row index within the block.
_BLOCK_BITS, _PLACE_BITS = 16, 23


@dataclass(frozen=True)
class Block:
    """A batch of tokenized documents: their passthrough values (``carries``), word counts and flattened word hashes."""

    number: int
    carries: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Block:
        words = unpack(row["vocabulary"], np.uint64)[0].take(
            _inflate(row["codes"][0], row["words"][0].as_py())
        )
        return cls(
            row["block"][0].as_py(),
            row["carries"][0].values,
            unpack(row["lengths"], np.int64)[0],
            words,
        )

    def row_numbers(self) -> np.ndarray:
        """Return row numbers that are unique across the input, regardless of document IDs."""
        return (self.number << _PLACE_BITS) + np.arange(len(self.lengths))


type KeysOf = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Tokenized blocks, materialized as a table so that a retried task reads the same block as the first attempt."""

    steps: IntermediateTables
    blocks: DataFrame
    documents: int
    words: int

    @classmethod
    def tokenise(
        cls,
        tables: IntermediateTables,
        docs: DataFrame,
        passthrough: Column,
        block_bytes: int = BLOCK_BYTES,
    ) -> Corpus:
        texts = docs.select(
            array(passthrough).alias("carries"),
            col("text").cast("string").alias("text"),
        )
        schema = StructType.fromDDL(
            "block long, words long, lengths binary, vocabulary binary, codes binary"
        )
        blocks = texts.mapInArrow(
            partial(_build_blocks, block_bytes),
            schema.add(texts.schema["carries"]).toNullable(),
        )
        blocks, metrics = tables.write_measured(
            blocks, documents=F.sum(size("carries")), words=F.sum("words")
        )
        return cls(tables, blocks, metrics["documents"] or 0, metrics["words"] or 0)

    def shards(self, keys_per_shard: int = KEYS_PER_SHARD) -> int:
        """Return the number of shards needed for one key per word plus one per document."""
        return (self.words + self.documents) // keys_per_shard + 1

    def count(self, key_func: KeysOf, shards: int) -> list[DataFrame]:
        """Build a count table, split into parts that should be written sequentially.

        Each row is a page of one ``shard``: sorted ``keys``, their ``counts``, the number of ``entries``, and a
        frequency ``spectrum`` with the number of keys seen 1, 2, ... ``SPECTRUM_LENGTH`` times.
        """
        return [
            self._messages(key_func, shards, shard_range)
            .groupBy("shard")
            .applyInArrow(_pages, COUNT_PAGES_SCHEMA)
            for shard_range in _split_into_rounds(shards)
        ]

    def look_up(
        self, key_func: KeysOf, count_table: DataFrame, shards: int
    ) -> DataFrame:
        """Look up keys in a count table and return responses for ``map_with_counts``. Missing keys count as 0."""
        responses = []
        for shard_range in _split_into_rounds(shards):
            requests = (
                self._messages(key_func, shards, shard_range)
                .drop("counts")
                .groupBy("shard")
            )
            pages = count_table.filter(
                col("shard").between(shard_range[0], shard_range[-1])
            ).select("shard", "keys", "counts")
            responses.append(
                self.steps.write(
                    requests.cogroup(pages.groupBy("shard")).applyInArrow(
                        _lookup_counts, _RESPONSE_SCHEMA
                    )
                )
            )
        return reduce(DataFrame.union, responses)

    def tally(self, key_func: KeysOf, shards: int) -> DataFrame:
        """Count keys in this corpus and return responses for ``map_with_counts``, without storing a count table."""
        requests = (
            self._messages(key_func, shards, shard_range).groupBy("shard")
            for shard_range in _split_into_rounds(shards)
        )
        return reduce(
            DataFrame.union,
            [
                self.steps.write(
                    grouped.applyInArrow(_aggregate_counts, _RESPONSE_SCHEMA)
                )
                for grouped in requests
            ],
        )

    def map_with_counts(
        self,
        responses: list[DataFrame],
        func: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block and, per response DataFrame, the counts of its distinct keys in key order."""
        tagged_responses = [
            df.withColumn("question", lit(query_id))
            for query_id, df in enumerate(responses)
        ]
        cogrouped = self.blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, tagged_responses).groupBy("block")
        )
        query_ids = range(len(responses))

        def process_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            block_responses = block_responses.sort_by("shard")
            row_query_ids = block_responses["question"].to_numpy()
            return func(
                Block.of(row),
                [
                    _unpack_counts(block_responses["counts"].filter(row_query_ids == q))
                    for q in query_ids
                ],
            )

        return cogrouped.applyInArrow(process_block, schema)

    def _messages(self, key_func: KeysOf, shards: int, shard_range: range) -> DataFrame:
        build_messages = partial(_messages, key_func, shards, shard_range)
        return self.blocks.mapInArrow(
            build_messages, f"shard long, block long, keys binary, {_COUNTS}"
        )


def _split_into_rounds(shards: int) -> list[range]:
    step = -(-shards // _ROUNDS)
    return [range(start, min(start + step, shards)) for start in range(0, shards, step)]


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_counter = count()
    for batch in batches:
        for chunk in text_slices(batch["text"], min(block_bytes, 1 << _PLACE_BITS)):
            if (block_index := next(block_counter)) >> _BLOCK_BITS:
                raise ValueError(
                    "An input partition holds too many blocks; repartition the documents."
                )
            words = tokenize_whitespace(batch["text"][chunk])
            arrays = {
                "lengths": words.lengths,
                "vocabulary": words.vocabulary_hashes(),
                "codes": _deflate(words.codes),
            }
            yield pa.record_batch(
                {
                    "block": [
                        (TaskContext.get().partitionId() << _BLOCK_BITS) + block_index
                    ],
                    "words": [len(words.codes)],
                    **{
                        name: pack(values, [0, len(values)])
                        for name, values in arrays.items()
                    },
                    "carries": to_list_array(
                        batch["carries"][chunk].flatten(), [len(words.lengths)]
                    ),
                }
            )


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign keys to equal-width ranges of the key space, so sorted keys have sorted shard IDs."""
    return (((keys >> 32) * np.uint64(shards)) >> 32).view(np.int64)


def _messages(
    key_func: KeysOf, shards: int, shard_range: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = Block.of(batch.slice(i, 1))
            keys = key_func(block)
            shard_ids = _assign_shards(keys, shards)
            keys, counts = np.unique(
                keys[(shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)],
                return_counts=True,
            )
            shard_ids = _assign_shards(keys, shards)
            offsets = run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block.number),
                    "keys": pack(keys, offsets),
                    "counts": _pack_counts(counts, offsets),
                }
            )


def _sum_counts_by_key(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and the index of each input key among the distinct keys."""
    keys, inverse = np.unique(
        unpack(messages["keys"], np.uint64)[0], return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, _unpack_counts(messages["counts"])).astype(np.int64),
        inverse,
    )


def _pages(messages: pa.Table) -> pa.Table:
    keys, counts, _ = _sum_counts_by_key(messages)
    offsets = np.append(np.arange(0, len(keys), _KEYS_PER_PAGE), len(keys))
    clipped = np.split(np.minimum(counts, SPECTRUM_LENGTH + 1), offsets[1:-1])
    return pa.table(
        {
            "shard": np.full(len(clipped), messages["shard"][0].as_py()),
            "keys": pack(keys, offsets),
            "counts": _pack_counts(counts, offsets),
            "entries": np.diff(offsets),
            "spectrum": [
                np.bincount(page, minlength=SPECTRUM_LENGTH + 2)[1:-1]
                for page in clipped
            ],
        }
    )


def _lookup_counts(messages: pa.Table, pages: pa.Table) -> pa.Table:
    query_keys = unpack(messages["keys"], np.uint64)[0]
    keys = unpack(pages["keys"], np.uint64)[0]
    order = np.argsort(keys, kind="stable")
    present, indices = lookup_sorted(keys[order], query_keys)
    counts = np.zeros(len(query_keys), np.int64)
    counts[present] = _unpack_counts(pages["counts"])[order[indices]]
    return _build_response(messages, counts)


def _aggregate_counts(messages: pa.Table) -> pa.Table:
    _, counts, inverse = _sum_counts_by_key(messages)
    return _build_response(messages, counts[inverse])


def _build_response(messages: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.binary_length(messages["keys"]).to_numpy() // 8)
    return messages.select(["block", "shard"]).append_column(
        "counts", _pack_counts(counts, offsets)
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    large = np.flatnonzero(counts >= _ESCAPE)
    small = pack(np.minimum(counts, _ESCAPE).astype(np.uint8), offsets)
    return pa.StructArray.from_arrays(
        [small, pack(counts[large], np.searchsorted(large, offsets))],
        ["small", "large"],
    )


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    small, large = column.flatten()
    counts = unpack(small, np.uint8)[0].astype(np.int64)
    counts[counts == _ESCAPE] = unpack(large, np.int64)[0]
    return counts


def _deflate(codes: np.ndarray) -> np.ndarray:
    """Byte-shuffle 32-bit integers and compress them with zstd. Byte shuffling helps small values compress."""
    return np.frombuffer(
        pa.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd"), np.uint8
    )


def _inflate(compressed: pa.BinaryScalar, length: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed.as_buffer(), 4 * length, "zstd"), np.uint8
    ).reshape(4, length)
    return np.column_stack(planes).view(np.int32).ravel()
