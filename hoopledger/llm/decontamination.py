"""Detect benchmark contamination in training text using spaced seeds, allowing a few word substitutions.

A *seed* is the hash of the words at the ``#`` positions of a mask; words at ``-`` positions are ignored. Both datasets
are hashed at every position and joined on seed, and the context around each hit is compared. The masks guarantee that
every overlap within the substitution limit has at least one matching seed, so there are no false negatives.

Training seeds are prefiltered during the scan with a Bloom filter of the benchmark seeds to avoid shuffling clean text.
The filter size is capped; an oversized benchmark only increases the number of false positives that reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    try_element_at,
    when,
)

from hoopledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    run_ids,
    positions_within_runs,
    text_slices,
)
from hoopledger.llm.rows import document_key, unwrap_rows, wrap_rows
from hoopledger.llm.words import tokenize_alphanumeric
from hoopledger.operators.lookup import lookup_join
from hoopledger.sources.scratch import IntermediateTables, materialize

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 27
# A seed is already a hash, so the Bloom filter takes its three probes from different bit ranges of it.
_PROBE_SHIFTS = (0, 18, 36)
_SLICE_BYTES, _HITS_PER_BATCH = 2_000_000, 20_000
# Padding for context positions outside the text. The two sides use different values so that padding never matches.
_BEYOND_DOCUMENT, _BEYOND_ITEM = 0, 1
_SEED_SCHEMA = "seed long, start long, words long, context array<long>"
_SPANS_TYPE = "array<struct<start long, end long>>"


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive words that match a benchmark item with at most ``substitutions`` mismatches.

    Positions past the end of either text count as substitutions. Items too short to meet the threshold must match in
    full, and items shorter than every mask are ignored as insufficient evidence of contamination. Masks that could
    miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self):
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("The window must hold every mask, and at most 31 words.")
        placements = [
            {start + offset for offset, symbol in enumerate(mask) if symbol == "#"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
            if mask[0] == mask[-1] == "#"
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss overlaps whose words {substituted} are substituted."
                )

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``spans`` and ``leaked_words`` to every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits; matching ignores
    case, punctuation and spacing. ``spans`` holds the merged overlaps as zero-based, end-exclusive word ranges. If
    several items share a passage, only the lowest ID is reported. Null texts are never flagged, and an empty benchmark
    flags nothing. Each row is evaluated on its own text, even if IDs are duplicated or null. Existing columns with the
    same names as the added ones are overwritten.
    """
    joined = wrap_rows(docs, identity=document_key()).join(
        _find_overlaps(docs, benchmark, rule), "identity", "left"
    )
    output_columns = {
        "contaminated": col("spans").isNotNull(),
        "item_ids": coalesce("item_ids", array()),
        "spans": coalesce("spans", array()),
        "leaked_words": expr(
            "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)"
        ),
    }
    return unwrap_rows(joined.withColumns(output_columns), *output_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, with their columns unchanged."""
    contaminated_keys = _find_overlaps(docs, benchmark, rule).select("identity")
    return unwrap_rows(
        wrap_rows(docs, identity=document_key()).join(
            contaminated_keys, "identity", "anti"
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    with IntermediateTables(docs.sparkSession) as tables:
        item_seeds = _extract_seeds(benchmark, col("item_id"), rule, _BEYOND_ITEM, None)
        min_matches = least("words", lit(rule.window - rule.substitutions)).alias(
            "needed"
        )
        grouped_seeds = item_seeds.groupBy(
            "seed", col("context").alias("item_context"), min_matches
        )
        item_seeds, metrics = tables.write_measured(
            grouped_seeds.agg(F.min("owner").alias("item_id"))
        )

        hits = tables.write(
            _extract_seeds(
                docs,
                document_key(),
                rule,
                _BEYOND_DOCUMENT,
                _SeedBloomFilter.of(item_seeds, metrics["rows"]),
            )
        )
        overlaps = _verify_hits(
            lookup_join(
                hits, item_seeds, "seed", "inner", spread_by=["owner", "start"]
            ),
            rule,
        )
        per_document = overlaps.groupBy(col("owner").alias("identity")).agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set("span")).alias("spans"),
        )
        return materialize(per_document.withColumn("spans", _merge_spans(col("spans"))))


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the hits that satisfy ``rule``, each with the ``span`` from its first to its last matching word."""
    match_bits = " + ".join(
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)"
        for i in range(rule.lead + rule.window)
    )
    windows = [
        f"(agreeing & {((1 << rule.window) - 1) << start}L)"
        for start in range(rule.lead + 1)
    ]
    overlap_bits = " | ".join(
        f"if(bit_count({window}) >= needed, {window}, 0L)" for window in windows
    )
    start_offset = "bit_count((shared & -shared) - 1)"
    end_offset = "length(bin(shared))"
    span = f"struct(start - {rule.lead} + {start_offset} AS start, start - {rule.lead} + {end_offset} AS end)"
    compared = hits.withColumn("agreeing", expr(match_bits)).withColumn(
        "shared", expr(overlap_bits)
    )
    # Use explode because a filter would be pushed down into the join, repeating the comparison for every window.
    return compared.select(
        "owner",
        "item_id",
        explode(expr(f"if(shared = 0, NULL, array({span}))")).alias("span"),
    )


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sorted_spans, array().cast(_SPANS_TYPE), merge_span)


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of benchmark seeds, capped at 16 MB."""

    bits: np.ndarray

    @classmethod
    def of(cls, item_seeds: DataFrame, num_seeds: int) -> _SeedBloomFilter:
        num_bits = min(
            _MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << num_seeds.bit_length()
        )
        bit_index = explode(
            array(
                *(
                    shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
                    for shift in _PROBE_SHIFTS
                )
            )
        )
        bits_by_word = item_seeds.select(bit_index.alias("bit")).groupBy(
            expr("bit div 64 AS word")
        )
        nonzero_words = bits_by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        ).toArrow()
        bits = np.zeros(num_bits // 64, np.int64)
        bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bits.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        candidates = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit_index = (seeds[candidates] >> shift) & (64 * len(self.bits) - 1)
            candidates = candidates[
                (self.bits[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
            ]
        return candidates


def _extract_seeds(
    texts: DataFrame,
    owner: Column,
    rule: OverlapRule,
    pad_value: int,
    wanted: _SeedBloomFilter | None,
) -> DataFrame:
    """Return one row per seed with its ``start``, the text's word count (``words``) and its hashed ``context``."""
    keyed_texts = texts.select(owner.alias("owner"), col("text").cast("string"))
    schema = (
        f"owner {keyed_texts.schema['owner'].dataType.simpleString()}, {_SEED_SCHEMA}"
    )
    return keyed_texts.mapInArrow(
        partial(_generate_seed_batches, rule, pad_value, wanted), schema
    )


def _generate_seed_batches(
    rule: OverlapRule,
    pad_value: int,
    wanted: _SeedBloomFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-rule.lead, rule.window)
    for texts in (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], _SLICE_BYTES)
    ):
        words = tokenize_alphanumeric(texts["text"])
        padded = np.insert(
            words.hashes(),
            np.repeat(lengths_to_offsets(words.lengths), rule.window),
            pad_value,
        )
        row_indices = run_ids(words.lengths)
        starts = positions_within_runs(words.lengths)
        positions = np.arange(len(row_indices)) + (row_indices + 1) * rule.window
        for mask_index, mask in enumerate(rule.masks):
            seeds = np.full(1, mask_index)
            for offset in (
                offset for offset, symbol in enumerate(mask) if symbol == "#"
            ):
                seeds = combine_hashes(
                    seeds, padded[offset : offset + len(padded) - len(mask) + 1]
                )
            seeds = seeds[positions]
            candidates = (
                np.arange(len(seeds)) if wanted is None else wanted.passing(seeds)
            )
            candidates = candidates[
                starts[candidates] + len(mask) <= words.lengths[row_indices[candidates]]
            ]
            for batch_start in range(0, len(candidates), _HITS_PER_BATCH):
                hits = candidates[batch_start : batch_start + _HITS_PER_BATCH]
                context = padded[positions[hits, None] + context_offsets].view(np.int64)
                yield pa.record_batch(
                    {
                        "owner": texts["owner"].take(row_indices[hits]),
                        "seed": seeds[hits].view(np.int64),
                        "start": starts[hits],
                        "words": words.lengths[row_indices[hits]],
                        "context": to_list_array(
                            context.ravel(), np.full(len(hits), len(context_offsets))
                        ),
                    }
                )
