"""URL filtering with explicit rules, falling back to a logistic regression on hashed character n-grams.

The rules compile to one Spark expression and the model has a fixed size, so classification is one pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from hoopledger.llm.arrays import (
    combine_hashes,
    run_ids,
    positions_within_runs,
    mix64,
    text_slices,
    unpack,
)
from hoopledger.llm.learning import (
    SPARSE_ROW_TYPE,
    LogisticRegression,
    SparseRows,
    collect_training_data,
)
from hoopledger.llm.rows import unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"
BLOCK_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_BYTES = range(3, 6)
_NUM_HASH_BUCKETS = 1 << 16
_REG_PARAM = 1e-3
_CHUNK_BYTES = 500_000


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host_and_path(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path without query or fragment. Both are empty without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


@dataclass(frozen=True)
class UrlFilter:
    regression: LogisticRegression

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
    ) -> UrlFilter:
        """Train on at most ``max_training_rows`` distinct URLs from a table with ``url`` and ``blocked`` columns.

        Rows with a null in either column are dropped, and conflicting labels for a URL are averaged. A filter trained
        on no rows allows every URL that no rule blocks.
        """
        valid_labels = labelled.select(
            "url", col("blocked").cast("double").alias("target")
        ).dropna()
        sample = valid_labels.groupBy("url").agg(avg("target").alias("target"))
        sample = sample.orderBy(xxhash64("url")).limit(max_training_rows)

        def featurize(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [batch.to_arrow() for batch in _extract_features(hosts, paths)]
            )

        features, targets = collect_training_data(
            sample,
            arrow_udf(featurize, SPARSE_ROW_TYPE)(
                *extract_host_and_path("url").values()
            ),
            key="url",
        )
        return cls(
            LogisticRegression.fit(
                features, targets, 2 * _NUM_HASH_BUCKETS, _REG_PARAM, batch_rows=128
            )
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        block_threshold: float = BLOCK_THRESHOLD,
    ) -> DataFrame:
        """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

        ``rule`` is the longest matching rule, or null; ties go to the first listed. If no rule matches, the
        verdict is based on ``score``, the probability that the URL should be blocked. A null URL has an empty host and
        path. Identical URLs get the same verdict. Existing columns with the output names are replaced.
        """
        regression = self.regression

        def predict_proba(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        regression.probabilities(batch)
                        for batch in _extract_features(hosts, paths)
                    ]
                )
            )

        rule_exprs = [
            when(
                rule.fits(col("host"), col("path")),
                array(lit(str(rule)), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(str(rule)))
        ]
        matched_rule = coalesce(*rule_exprs, lit(None).cast("array<string>"))
        score = arrow_udf(predict_proba, "double")("host", "path")
        scored = wrap_rows(pages, **extract_host_and_path("url")).withColumn(
            "score", score
        )
        verdict = coalesce(
            matched_rule[1],
            when(col("score") > block_threshold, BLOCK).otherwise(ALLOW),
        )
        classified = scored.withColumns({"rule": matched_rule[0], "verdict": verdict})
        return unwrap_rows(classified, "host", "path", "rule", "verdict", "score")


def _extract_features(hosts: pa.Array, paths: pa.Array) -> Iterator[SparseRows]:
    for chunk in text_slices(
        pc.binary_join_element_wise(hosts, paths, ""), _CHUNK_BYTES
    ):
        yield _hash_ngrams(hosts[chunk]).beside(
            _hash_ngrams(paths[chunk]), _NUM_HASH_BUCKETS
        )


def _hash_ngrams(strings: pa.Array) -> SparseRows:
    """Build binary hashed n-gram features. Unlike relative frequencies, they cannot be diluted by padding a URL."""
    content, lengths = unpack(pc.ascii_lower(strings), np.uint8)
    string_ids = run_ids(lengths)
    positions = positions_within_runs(lengths)
    ngram_hashes, rows, columns = content, [], []
    for length in range(2, _NGRAM_BYTES.stop):
        ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), content)
        if length in _NGRAM_BYTES:
            is_complete = positions >= length - 1
            rows.append(string_ids[is_complete])
            columns.append(mix64(ngram_hashes[is_complete]) % _NUM_HASH_BUCKETS)
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(lengths), _NUM_HASH_BUCKETS
    )
    return counts.with_values(np.ones(len(counts.values)))
