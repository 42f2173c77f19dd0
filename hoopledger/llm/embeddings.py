"""Near-duplicate embedding detection using binary quantisation with correction factors (after Gao and Long, 2024).

Each unit vector is zero-padded, randomly rotated, and quantised to its sign bits. Inverting the rotation and dividing
by a stored correction factor gives the vector plus an orthogonal error with a known norm and a uniformly random
direction. Each vector has two such codes under independent rotations, so the dot product of one vector's first
reconstruction with another's second is an unbiased estimate of their cosine similarity, with a known confidence
bound. Exact similarity is only checked for pairs whose upper bound reaches the threshold.

Candidates come from locality-sensitive hashing (LSH): vectors share a bucket if any *band* of their code bits
matches. Only codes are shuffled to the buckets; full vectors are joined in for the candidates that need verification.
Oversized buckets are split into tiles, exact duplicates are removed up front, and tiles emit link counts and spanning
edges instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    expr,
    first,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from hoopledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_ids,
    pack,
    run_offsets,
    unpack,
)
from hoopledger.operators.components import connected_components
from hoopledger.operators.lookup import lookup_join
from hoopledger.sources.scratch import IntermediateTables, materialize

_BUCKET_KEY = ["scope", "dimensions", "band", "bits"]
_TILE_KEY = [*_BUCKET_KEY, "first_lane", "second_lane"]
_ENCODED_TYPE = (
    "struct<code binary, first_factor double, second_factor double, bands array<long>>"
)
_TILE_BATCH_ROWS = 128
# Maximum average number of unrelated vectors per bucket before the band width grows by one bit.
_BUCKET_ROWS = 64


@dataclass(frozen=True)
class LSHConfig:
    """Parameters for the LSH similarity search.

    A pair at the threshold shares no band with probability ``miss_rate``, 3 in 100,000 by default, and closer
    pairs far less often. Unrelated vectors collide with probability ``bands / 2 ** band_bits``, so ``sized_for``
    raises both for large labels. The confidence bound fails with probability below ``exp(-deviations ** 2 / 2)``.
    """

    threshold: float = 0.98
    bands: int = 24
    band_bits: int = 16
    deviations: float = 5.0
    tile_rows: int = 512
    seed: int = 0

    @property
    def miss_rate(self) -> float:
        return (
            float(1 - (1 - np.arccos(self.threshold) / np.pi) ** self.band_bits)
            ** self.bands
        )

    def sized_for(self, num_vectors: int) -> LSHConfig:
        """Return a config that keeps buckets small for ``num_vectors`` without increasing the miss rate.

        With a fixed band width, random collisions would grow quadratically with the number of vectors per label.
        """
        config = replace(
            self,
            band_bits=max(self.band_bits, (num_vectors // _BUCKET_ROWS).bit_length()),
        )
        while config.miss_rate > self.miss_rate:
            config = replace(config, bands=config.bands + 1)
        return config


def near_duplicate_vectors(
    embeddings: DataFrame, search: LSHConfig = LSHConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    The input needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Two rows are linked if their
    labels are equal and their double-precision cosine similarity is at least the threshold. There are no false
    positives. ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals the
    row's ``vec_id``.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows count as separate vectors; a row with a null id
    is linked normally but is never kept. Empty input gives an empty result.
    """
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(
        xxhash64("label", "embedding").alias("high"),
        xxhash64("embedding", "label").alias("low"),
    )
    hashed = embeddings.select(
        "vec_id", "embedding", "label", when(is_valid, digest).alias("digest")
    )
    max_label_count = (
        hashed.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    search = search.sized_for(max_label_count or 0)

    with IntermediateTables(embeddings.sparkSession) as tables:
        vectors = tables.write(_encode_distinct_vectors(hashed, search))
        candidates = tables.write(
            _map_tiles(_assign_tiles(tables, vectors, search), _candidate_rows, search)
        )
        candidate_vectors = lookup_join(
            candidates,
            vectors.select("node", "copies", "embedding"),
            "node",
            "inner",
            spread_by=_TILE_KEY,
        )
        links = tables.write(
            _map_tiles(
                candidate_vectors,
                _linked_rows,
                search,
                "node long, root long, links long",
            )
        )

        components = connected_components(links.select("node", "root")).select(
            "node", "component"
        )
        nodes = tables.write(
            vectors.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(components, "node", "left")
            .selectExpr(
                "digest",
                "first_id",
                "coalesce(component, node) AS component",
                "copies - 1 + nvl(links, 0) AS n_links",
            )
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        clustered = lookup_join(
            nodes, component_ids, "component", "inner", spread_by=["digest"]
        )
        result = lookup_join(
            tables.write(hashed.select("vec_id", "digest")),
            clustered,
            "digest",
            "left",
            spread_by=["vec_id"],
        )
        result = result.selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        return materialize(
            result.withColumn("kept", expr("nvl(vec_id = component_id, false)"))
        )


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser for vectors of a fixed dimension. Every task derives the same rotations from the seed."""

    search: LSHConfig
    dimensions: int

    @cached_property
    def rotations(self) -> np.ndarray:
        """Two matrices with uniformly random orthonormal columns, each with a row per code bit."""
        num_bits = 8 * -(
            -max(2 * self.dimensions, self.search.bands * self.search.band_bits) // 16
        )
        gaussian = np.random.default_rng([self.search.seed, self.dimensions]).normal(
            size=(2, num_bits, self.dimensions)
        )
        orthonormal, triangular = np.linalg.qr(gaussian)
        return orthonormal * np.sign(np.diagonal(triangular, axis1=1, axis2=2))[:, None]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits of both codes (one row per vector) and the correction factors (one row per code)."""
        rotated = unit_vectors @ self.rotations.mT
        return np.hstack(rotated > 0), np.abs(rotated).sum(axis=2)

    def reconstruct(
        self, bits: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        signs = 2.0 * bits.reshape(len(bits), 2, -1)[:, code_index] - 1
        return signs @ self.rotations[code_index] / factors[:, None]

    def estimate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine estimates and their error bounds for two sets of reconstructions.

        Each bound limits how far the similarity of a true match may be underestimated. A reconstruction error only
        contributes through the component of the other side that is orthogonal to its own vector.
        """
        left_sq_errors, right_sq_errors = (
            np.maximum((side**2).sum(axis=1) - 1, 0) for side in (left, right)
        )
        max_sin_squared = 1 - max(self.search.threshold, 0) ** 2
        variance = max_sin_squared * np.add.outer(
            left_sq_errors, right_sq_errors
        ) + np.outer(left_sq_errors, right_sq_errors)
        return left @ right.T, self.search.deviations * np.sqrt(
            variance / max(self.dimensions - 1, 1)
        )

    def band_values(self, bits: np.ndarray) -> np.ndarray:
        bands = self.search.bands
        width = self.search.band_bits
        return bits[:, : bands * width].reshape(len(bits), bands, width) @ (
            1 << np.arange(width)
        )


def _encode_distinct_vectors(df: DataFrame, search: LSHConfig) -> DataFrame:
    """Deduplicate and encode vectors, giving each a ``node`` id and an occurrence count in ``copies``."""

    def encode_batch(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        parts = [
            _encode(Quantiser(search, int(n)), vectors.filter(lengths == n))
            for n in np.unique(lengths)
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    deduplicated = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest", xxhash64("label").alias("scope"))
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    nodes = deduplicated.withColumns(
        {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
    )
    return nodes.withColumn(
        "codes", arrow_udf(encode_batch, _ENCODED_TYPE)("embedding")
    ).select(*nodes.columns, "codes.*")


def _encode(quantiser: Quantiser, vectors: pa.Array) -> pa.StructArray:
    bits, (first_factors, second_factors) = quantiser.encode(_l2_normalize(vectors))
    codes = np.packbits(bits, axis=1)
    bands = quantiser.band_values(bits)
    fields = {
        "code": pack(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]),
        "first_factor": first_factors,
        "second_factor": second_factors,
        "bands": to_list_array(bands.ravel(), np.full(len(bands), bands.shape[1])),
    }
    return pa.record_batch(fields).to_struct_array()


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_tiles(
    tables: IntermediateTables, vectors: DataFrame, search: LSHConfig
) -> DataFrame:
    """Explode codes into their LSH buckets. Oversized buckets are salted into lanes, with one tile per lane pair."""
    payload_cols = ["node", "code", "first_factor", "second_factor"]
    postings = vectors.select(
        *payload_cols, "scope", "dimensions", posexplode("bands").alias("band", "bits")
    )
    num_lanes = ceil(count("*") / search.tile_rows).alias("lanes")
    oversized_buckets = tables.write(
        postings.groupBy(_BUCKET_KEY).agg(num_lanes).filter("lanes > 1")
    )
    salted = lookup_join(
        postings, oversized_buckets, _BUCKET_KEY, "left", spread_by=["node"]
    ).fillna({"lanes": 1})
    salted = salted.selectExpr(
        "*",
        "pmod(xxhash64(node), lanes) AS lane",
        "explode(sequence(0, lanes - 1)) AS other",
    )
    lane_exprs = (
        "least(lane, other) AS first_lane",
        "greatest(lane, other) AS second_lane",
    )
    return salted.selectExpr(*_BUCKET_KEY, *lane_exprs, "lane", *payload_cols)


def _map_tiles(
    df: DataFrame,
    func: Callable[[Quantiser, pa.RecordBatch], pa.RecordBatch],
    search: LSHConfig,
    schema: str | None = None,
) -> DataFrame:
    """Apply ``func`` like a grouped map, but to batches of complete tiles, since most tiles are very small."""
    sorted_df = df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "lane", "code", "node"
    )
    return sorted_df.mapInArrow(
        partial(_process_tile_batches, func, search), schema or df.schema
    )


def _process_tile_batches(
    func: Callable, search: LSHConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_quantiser = lru_cache(maxsize=4)(partial(Quantiser, search))
    return filter(
        len,
        (
            func(get_quantiser(batch["dimensions"][0].as_py()), batch)
            for batch in _batch_tiles(batches)
        ),
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEY))


def _batch_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles with the same vector dimension, skipping single-row tiles."""

    def split_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(_tile_offsets(rows))
        rows, sizes = rows.filter(np.repeat(sizes > 1, sizes)), sizes[sizes > 1]
        offsets = run_offsets(
            np.repeat(lengths_to_offsets(sizes)[:-1] // _TILE_BATCH_ROWS, sizes),
            rows["dimensions"].to_numpy(),
        )
        return (rows[start:end] for start, end in pairwise(offsets))

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_offsets(rows)[-2]
        yield from split_batch(rows[:last_tile_start])
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield from split_batch(rows)


def _candidate_pairs(
    quantiser: Quantiser, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs whose upper bound reaches the threshold.

    To avoid duplicates, each pair is emitted only for its first matching band.
    """
    tile = run_ids(np.diff(_tile_offsets(batch)))
    lane = batch["lane"].to_numpy()
    band = batch["band"].to_numpy()
    left, right = (
        np.flatnonzero(lane == batch[side].to_numpy())
        for side in ("first_lane", "second_lane")
    )
    bits = np.unpackbits(unpack(batch["code"], np.uint8)[0]).reshape(len(batch), -1)
    cosines, error_bounds = quantiser.estimate(
        quantiser.reconstruct(bits, batch["first_factor"].to_numpy(), 0)[left],
        quantiser.reconstruct(bits, batch["second_factor"].to_numpy(), 1)[right],
    )
    pair_mask = np.equal.outer(tile[left], tile[right]) & np.less.outer(left, right)
    left_idx, right_idx = np.nonzero(
        pair_mask & (cosines + error_bounds >= quantiser.search.threshold)
    )
    a, b = left[left_idx], right[right_idx]
    for band_idx, values in enumerate(quantiser.band_values(bits).T):
        keep_mask = (band[a] <= band_idx) | (values[a] != values[b])
        a, b = a[keep_mask], b[keep_mask]
    return a, b


def _candidate_rows(quantiser: Quantiser, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(np.union1d(*_candidate_pairs(quantiser, batch)))


def _linked_rows(quantiser: Quantiser, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs and return each linked row's link count and component root within its tile."""
    a, b = _candidate_pairs(quantiser, batch)
    unit_vectors = _l2_normalize(batch["embedding"])
    is_linked = (unit_vectors @ unit_vectors.T)[a, b] >= quantiser.search.threshold
    src = np.concatenate([a[is_linked], b[is_linked]])
    dst = np.concatenate([b[is_linked], a[is_linked]])
    link_counts = np.bincount(src, batch["copies"].to_numpy()[dst], len(batch)).astype(
        np.int64
    )

    roots = np.arange(len(batch))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    nodes = batch["node"].to_numpy()
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
