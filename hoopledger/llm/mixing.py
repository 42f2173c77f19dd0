"""Resample sources to target mixture weights using Poisson sampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is Poisson
distributed with that mean, drawn by inverse transform sampling on a hash of the document. The same input and seed
therefore give the same mixture on any cluster and after any retry. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    md5,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hoopledger.llm.rows import text_byte_length, unwrap_rows, wrap_rows
from hoopledger.sources.scratch import IntermediateTables, materialize

# The join key is a fixed-size digest, so broadcasting this many sources takes about a megabyte.
MAX_BROADCAST_SOURCES = 10_000

# The total probability mass beyond these tail bounds is below the resolution of the 53-bit uniform variate.
_TAIL_DEVIATIONS = 9
_TAIL_MARGIN = 20
_UNIFORM_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    broadcast_sources: int = MAX_BROADCAST_SOURCES,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share of the text, and shuffle the result.

    ``weights`` are relative. Unlisted sources are dropped, and listed sources with no documents are ignored.
    Without ``weights``, shares are proportional to ``size ** (1 / temperature)``: 1 keeps the original mixture and
    higher values flatten it. The expected output size is ``epochs`` times the input size, where a document's size is
    its UTF-8 byte length (0 for null text) plus one separator.

    Each output row gains its source's ``target_weight`` and ``rate``, a zero-based ``copy`` index, and the
    ``shuffle_key`` by which the result is sorted. Null is treated as a separate source. Sampling is keyed on
    ``doc_id``, falling back to the text for null ids, so duplicate rows get the same copy count. Empty input gives
    empty output. Added columns replace input columns of the same name.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or not temperature > 0
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, and the temperature positive."
        )
    sample_hash = xxhash64(lit(seed), coalesce("doc_id", xxhash64("text")))
    rows = wrap_rows(docs, origin=_digest(col("source")), draw=sample_hash)
    rates, num_sources = _compute_sampling_rates(docs, weights, temperature, epochs)
    with_rates = _with_sampling_rates(rows, rates, num_sources, broadcast_sources)

    uniform = shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / float(1 << _UNIFORM_BITS)
    with_counts = with_rates.withColumn(
        "copies", poisson_quantile(col("rate"), uniform)
    )
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    copies = with_counts.withColumn("copy", explode(copy_indices)).withColumn(
        "shuffle_key", xxhash64("draw", "copy")
    )
    return unwrap_rows(copies, "target_weight", "rate", "copy", "shuffle_key").orderBy(
        "shuffle_key"
    )


def poisson_quantile(rate: Column, uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Probability masses are built from the lower tail using the ratio ``rate / count``, and normalised by their sum.
    This works for any rate, whereas ``exp(-rate)`` underflows to zero above a rate of about 745.
    """
    tail_width = _TAIL_DEVIATIONS * sqrt(rate)
    min_count = greatest(floor(rate - tail_width), lit(0))
    counts = sequence(min_count, ceil(rate + tail_width) + _TAIL_MARGIN)

    def make_state(mass: Column, total: Column, quantile: Column) -> Column:
        return struct(
            mass.alias("mass"), total.alias("total"), quantile.alias("quantile")
        )

    def accumulate_mass(target_mass: Column) -> Column:
        def update_state(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["mass"]
            quantile = when(total <= target_mass, count + 1).otherwise(acc["quantile"])
            return make_state(acc["mass"] * rate / (count + 1), total, quantile)

        return aggregate(
            counts, make_state(lit(1.0), lit(0.0), min_count), update_state
        )

    # Bind the target mass through a one-element array so Spark does not recompute it at every step.
    target_mass = array(uniform * accumulate_mass(lit(0.0))["total"])
    return transform(target_mass, lambda target: accumulate_mass(target)["quantile"])[0]


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> tuple[DataFrame, int]:
    """Return each source's ``row_share``, ``target_weight`` and ``rate``, along with the number of sources."""
    source_stats = docs.groupBy("source").agg(
        F.sum(text_byte_length() + 1).alias("size"), F.count("*").alias("documents")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight(col("source"), weights)
    )
    with IntermediateTables(docs.sparkSession) as intermediates:
        source_stats, totals = intermediates.write_measured(
            source_stats.withColumn("weight", weight),
            **{name: F.sum(name) for name in ("size", "documents", "weight")},
        )
        target_weight = col("weight") / (totals["weight"] or 1.0)
        rates = source_stats.select(
            _digest(col("source")).alias("origin"),
            (col("documents") / (totals["documents"] or 1)).alias("row_share"),
            target_weight.alias("target_weight"),
            (target_weight * (epochs * (totals["size"] or 0)) / col("size")).alias(
                "rate"
            ),
        )
        return materialize(rates), totals["rows"]


def _with_sampling_rates(
    rows: DataFrame, rates: DataFrame, num_sources: int, broadcast_limit: int
) -> DataFrame:
    """Join the rates, broadcasting at most ``broadcast_limit``. Other sources are too small to skew a shuffle join."""
    if num_sources <= broadcast_limit:
        return rows.join(broadcast(rates), "origin")
    is_large = col("row_share") * broadcast_limit >= 1
    broadcast_rates = broadcast(rates.filter(is_large))
    small_source_rows = rows.join(broadcast_rates, "origin", "left_anti").join(
        rates.filter(~is_large), "origin"
    )
    return rows.join(broadcast_rates, "origin").unionByName(small_source_rows)


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit([*named_weights]).cast("array<string>"),
        lit([*named_weights.values()]).cast("array<double>"),
    )
    mapped_weight = coalesce(try_element_at(weight_map, source), lit(0.0))
    return when(source.isNull(), float(weights.get(None, 0))).otherwise(mapped_weight)


def _digest(source: Column) -> Column:
    return coalesce(md5(source.cast("string")), lit(""))
