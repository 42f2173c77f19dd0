"""An exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending document frequency, two sets can only reach the threshold if their *prefixes*
overlap. Sets with the same size and prefix pass or fail every filter together, so they are collapsed into one
*group*. Group pairs are filtered first, and the remaining candidates are expanded into set pairs and verified.

Shingles unique to one document sort first and can never match, so only their count is stored. For most documents
they fill the whole prefix, which excludes those documents from the join. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    first,
    max_by,
    posexplode,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from hoopledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    run_ids,
    positions_within_runs,
    run_offsets,
    run_sums,
)
from hoopledger.llm.counting import WIDE_ROW_PARQUET_OPTIONS, Block, Corpus
from hoopledger.llm.rows import document_key, unwrap_rows, wrap_rows
from hoopledger.operators.components import connected_components
from hoopledger.operators.lookup import lookup_join, prefilter_by_keys
from hoopledger.sources.scratch import (
    IntermediateTables,
    materialize,
    materialize_with_metrics,
)

THRESHOLD = 0.8
SHINGLE_WORDS = 5

# Approximate number of groups on each side of a tile when comparing groups that share a prefix shingle.
_TILE_GROUPS = 512
_PROFILE_SCHEMA = """
    number long, identity struct<doc_id long, text_hash long>, size long,
    set_digest binary, prefix_digest binary, prefix_length int, shared array<long>
"""


def near_duplicate_clusters(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` per input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each text is represented by its set of shingles, or by
    a single shingle of all its words if it is too short. Two rows are linked if the Jaccard similarity of their sets
    is at least ``threshold``. Null and blank texts are never linked, even to identical rows.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null. Rows with
    duplicate ids are compared individually. Other input columns are ignored, and empty input gives an empty result.
    """
    return _find_clusters(docs, threshold, shingle_words).select(
        "identity.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per cluster from ``near_duplicate_clusters``, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by text hash.
    """
    clusters = _find_clusters(docs, threshold, shingle_words)
    keep_flags = clusters.groupBy("identity").agg(
        bool_or("kept").alias("stays"), bool_and("kept").alias("untouched")
    )
    affected_keys, metrics = materialize_with_metrics(
        keep_flags.filter("NOT untouched"), repeated=count_if("stays")
    )
    wrapped = wrap_rows(docs, identity=document_key())
    deduplicated = wrapped.join(affected_keys, "identity", "anti")
    if metrics["repeated"]:
        exact_duplicates = wrapped.join(
            affected_keys.filter("stays"), "identity", "semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["identity"])
        )
    return unwrap_rows(deduplicated)


def similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The first result has ``a``, ``b`` and ``jaccard``, with each set identified by its smallest ``doc_id``. The second
    maps ``doc_id`` to that ``representative`` for every input row. Rows are handled as in ``near_duplicate_clusters``.
    A cluster of n near-duplicates has about n * n / 2 pairs, so prefer clusters unless the pairs are needed.
    """
    with IntermediateTables(docs.sparkSession, WIDE_ROW_PARQUET_OPTIONS) as tables:
        index = _PrefixIndex.build(tables, docs, threshold, shingle_words)
        members = index.members.withColumn("label", col("group"))
        self_pairs = members.select(
            *(struct("group", "label").alias(side) for side in "ab")
        ).distinct()
        links = index.verified(
            _expand_group_pairs(
                index.pairs_across_labels(members).union(self_pairs), members
            )
        )

        representatives = index.sets.select("set", "representative")
        for side in "ab":
            links = lookup_join(
                links,
                representatives.toDF(side, f"{side}_id"),
                side,
                "inner",
                spread_by=["a", "b"],
            )
        pairs = links.selectExpr(
            "least(a_id, b_id) AS a", "greatest(a_id, b_id) AS b", "jaccard"
        )
        joined = lookup_join(
            index.documents, representatives, "set", "left", spread_by=["number"]
        )
        membership = joined.selectExpr(
            "identity.doc_id",
            "coalesce(representative, identity.doc_id) AS representative",
        )
        return materialize(pairs), materialize(membership)


def _find_clusters(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Find clusters in two passes, skipping redundant comparisons within a known cluster.

    The first pass compares each group only with the hub group of each prefix shingle, which connects a cluster of
    any size in linear work. The second is exhaustive, but only compares across clusters from the first pass.
    """
    with IntermediateTables(docs.sparkSession, WIDE_ROW_PARQUET_OPTIONS) as tables:
        index = _PrefixIndex.build(tables, docs, threshold, shingle_words)
        links = index.verified(index.pairs_with_hubs())
        members = index.labelled_by(links)
        cross_cluster_links = index.verified(
            _expand_group_pairs(index.pairs_across_labels(members), members)
        )
        if not cross_cluster_links.isEmpty():
            members = index.labelled_by(links.union(cross_cluster_links))

        labelled = lookup_join(
            index.documents,
            members.select("set", "label"),
            "set",
            "left",
            spread_by=["number"],
        )
        labelled = tables.write(
            labelled.withColumn("label", coalesce("label", "number"))
        )
        sort_key = struct(col("identity.doc_id").isNull(), "identity", "number")
        representatives = tables.write(
            labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
        )
        joined = lookup_join(
            labelled, representatives, "label", "inner", spread_by=["number"]
        )
        cluster_exprs = (
            "first.identity.doc_id AS component_id",
            "number = first.number AS kept",
        )
        return materialize(
            joined.selectExpr("identity", "size AS n_shingles", *cluster_exprs)
        )


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index of prefix shingles. Rows, sets and groups are identified by their smallest row ``number``.

    ``postings`` has one row per group and prefix ``shingle``. Its ``reach`` is the largest set size with which the
    group can still meet the threshold if this is their first common shingle. Requiring each side's size to be within
    the other's ``reach`` applies both the size filter and the positional filter.
    """

    steps: IntermediateTables
    threshold: Fraction
    documents: DataFrame
    sets: DataFrame
    members: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        tables: IntermediateTables,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
    ) -> _PrefixIndex:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles need at least one word."
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        with IntermediateTables(
            docs.sparkSession, WIDE_ROW_PARQUET_OPTIONS
        ) as corpus_tables:
            corpus = Corpus.tokenise(corpus_tables, docs, document_key())
            frequencies = corpus.tally(
                lambda block: _shingle_sets(block, shingle_words)[0], corpus.shards()
            )
            build_profiles = partial(_build_profiles, ratio, shingle_words)
            profiles = tables.write(
                corpus.map_with_counts([frequencies], build_profiles, _PROFILE_SCHEMA)
            )

        attribute_aggs = [
            first(name).alias(name)
            for name in ("size", "prefix_digest", "prefix_length", "shared")
        ]
        id_aggs = F.min("number").alias("set"), F.min("identity.doc_id").alias(
            "representative"
        )
        sets = tables.write(
            profiles.filter("set_digest IS NOT NULL")
            .groupBy("set_digest")
            .agg(*id_aggs, *attribute_aggs)
        )
        doc_digests = profiles.select("number", "identity", "size", "set_digest")
        documents = lookup_join(
            doc_digests,
            sets.select("set_digest", "set"),
            "set_digest",
            "left",
            spread_by=["number"],
        )
        documents = tables.write(
            documents.selectExpr(
                "number", "identity", "size", "coalesce(set, number) AS set"
            )
        )
        tables.release(profiles)

        groups = sets.groupBy("prefix_digest").agg(F.min("set").alias("group"))
        members = lookup_join(
            sets.select("set", "prefix_digest"),
            groups,
            "prefix_digest",
            "inner",
            spread_by=["set"],
        )
        members = tables.write(members.select("set", "group"))

        prefix_expr = "slice(shared, 1, prefix_length) AS prefix"
        max_size_expr = f"(n_shared - at) * {ratio.numerator + ratio.denominator}L div {ratio.numerator} - size"
        postings = (
            sets.selectExpr("set", "size", "size(shared) AS n_shared", prefix_expr)
            .join(members.filter("set = group"), "set")
            .select(
                "group", "size", "n_shared", posexplode("prefix").alias("at", "shingle")
            )
            .selectExpr("shingle", "group", "size", f"{max_size_expr} AS reach")
        )
        return cls(tables, ratio, documents, sets, members, tables.write(postings))

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with the first set of its own group and of each prefix shingle's hub group.

        A shingle's hub is the group with the largest size tolerance, ``reach - size``.
        """
        tolerance = (col("reach") - col("size")).alias("tolerance")
        hubs = self.postings.groupBy("shingle").agg(
            F.max(struct(tolerance, "group", "size", "reach")).alias("b")
        )
        joined = lookup_join(
            self.postings, hubs, "shingle", "inner", spread_by=["group"]
        )
        candidates = joined.withColumn("a", struct("size", "reach")).filter(
            _passes_size_filter()
        )
        group_hubs = (
            candidates.selectExpr("group", "b.group AS b")
            .filter("group != b")
            .distinct()
        )
        hub_pairs = lookup_join(
            self.members, group_hubs, "group", "inner", spread_by=["set"]
        ).selectExpr("set AS a", "b")
        return hub_pairs.union(self.members.selectExpr("set AS a", "group AS b"))

    def pairs_across_labels(self, members: DataFrame) -> DataFrame:
        """Return all pairs ``a``, ``b`` of ``(group, label)`` that have different labels and pass the filters.

        For each shingle, groups with its most frequent label appear on only one side of the join, so they are never
        compared with each other.
        """
        postings = self.steps.write(
            self.postings.join(members.select("group", "label").distinct(), "group")
        )
        shingle_stats = (
            postings.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("label", "count").alias("main_label"),
                ceil((F.sum("count") - F.max("count")) / _TILE_GROUPS).alias("a_lanes"),
                ceil(F.sum("count") / _TILE_GROUPS).alias("b_lanes"),
            )
        )
        shingle_stats = self.steps.write(shingle_stats.filter("a_lanes > 0"))
        multi_label_postings = self.steps.write(
            lookup_join(
                postings,
                shingle_stats,
                "shingle",
                "inner",
                spread_by=["group", "label"],
            )
        )
        self.steps.release(postings, shingle_stats)

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.selectExpr(
                "shingle",
                f"pmod(xxhash64(group, label), {side}_lanes) AS {side}_lane",
                f"explode(sequence(0, {other_side}_lanes - 1)) AS {other_side}_lane",
                f"struct(group, label, size, reach, label = main_label AS is_main) AS {side}",
            )

        minority_postings = assign_tiles(
            multi_label_postings.filter("label != main_label"), "a", "b"
        )
        joined = minority_postings.join(
            assign_tiles(multi_label_postings, "b", "a"),
            ["shingle", "a_lane", "b_lane"],
        )
        candidates = joined.filter(
            _passes_size_filter() & expr("b.is_main OR a.label < b.label")
        )
        return candidates.selectExpr(
            "struct(a.group, a.label) AS a", "struct(b.group, b.label) AS b"
        ).distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct set pairs ``a``, ``b`` that meet the threshold, with their ``jaccard`` similarity."""
        ordered = candidates.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        pairs = joined = self.steps.write(ordered.distinct())
        for side in "ab":
            shingle_sets = self.sets.selectExpr(
                f"set AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            shingle_sets = prefilter_by_keys(shingle_sets, pairs.select(side))
            joined = lookup_join(
                joined,
                shingle_sets,
                side,
                "inner",
                spread_by=["a", "b"],
                skewed_like=pairs,
            )
        overlap = (
            size(array_intersect("a_shared", "b_shared")).cast("long").alias("overlap")
        )
        pair_overlaps = self.steps.write(
            joined.select("a", "b", expr("a_size + b_size AS sizes"), overlap)
        )
        union_size = col("sizes") - col("overlap")
        matches = pair_overlaps.filter(
            col("overlap") * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return matches.select("a", "b", (col("overlap") / union_size).alias("jaccard"))

    def labelled_by(self, links: DataFrame) -> DataFrame:
        """Return ``members`` with a ``label`` column holding the smallest set id in each connected component."""
        components = connected_components(links.select("a", "b")).selectExpr(
            "node AS set", "component"
        )
        labelled = self.members.join(components, "set", "left")
        return self.steps.write(
            labelled.selectExpr("set", "group", "coalesce(component, set) AS label")
        )


def _passes_size_filter() -> Column:
    return expr("a.size <= b.reach AND b.size <= a.reach")


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into set pairs, rebalancing so that large groups do not skew the second join."""
    for side in "ab":
        sets = members.select(struct("group", "label").alias(side), "set")
        expanded = group_pairs.join(sets, side).withColumn(side, col("set"))
        group_pairs = expanded.select("a", "b").hint("rebalance")
    return group_pairs


def _shingle_sets(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each document's sorted distinct shingles, and the shingle count per document."""
    padding = shingle_words - 1
    padded = np.insert(
        block.words, np.repeat(lengths_to_offsets(block.lengths)[1:], padding), 0
    )
    window_hashes = padded[: len(padded) - padding]
    for offset in range(1, shingle_words):
        window_hashes = combine_hashes(
            window_hashes, padded[offset : offset + len(window_hashes)]
        )
    counts = np.maximum(block.lengths - padding, block.lengths > 0)
    doc_indices = run_ids(counts)
    shingles = window_hashes[
        lengths_to_offsets(block.lengths + padding)[doc_indices]
        + positions_within_runs(counts)
    ]

    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(doc_indices, shingles)[:-1]
    return shingles[distinct_indices], np.bincount(
        doc_indices[distinct_indices], minlength=len(counts)
    )


def _build_profiles(
    threshold: Fraction,
    shingle_words: int,
    block: Block,
    count_lookups: list[np.ndarray],
) -> pa.Table:
    """Compute each document's set size and, if it shares enough shingles to match, those shingles, rarest first."""
    shingles, sizes = _shingle_sets(block, shingle_words)
    frequencies = count_lookups[0][np.unique(shingles, return_inverse=True)[1]]
    n_shared = run_sums(frequencies > 1, sizes, np.int64)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)

    offsets = lengths_to_offsets(sizes)
    set_digests = [None] * len(sizes)
    prefix_digests = [None] * len(sizes)
    shared = [shingles[:0]]
    for i in np.flatnonzero(prefix_lengths):
        doc_slice = slice(offsets[i], offsets[i + 1])
        shared.append(
            shingles[doc_slice][
                np.argsort(frequencies[doc_slice], kind="stable")[-n_shared[i] :]
            ]
        )
        set_digests[i] = xxh3_128_digest(shingles[doc_slice].tobytes())
        prefix_digests[i] = xxh3_128_digest(
            sizes[i].tobytes() + shared[-1][: prefix_lengths[i]].tobytes()
        )
    return pa.table(
        {
            "number": block.row_numbers(),
            "identity": block.carries,
            "size": sizes,
            "set_digest": pa.array(set_digests, pa.binary()),
            "prefix_digest": pa.array(prefix_digests, pa.binary()),
            "prefix_length": prefix_lengths.astype(np.int32),
            "shared": to_list_array(
                np.concatenate(shared).view(np.int64), n_shared * (prefix_lengths > 0)
            ),
        }
    )
