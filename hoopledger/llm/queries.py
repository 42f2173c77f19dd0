"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hoopledger.llm.decontamination import flag_contaminated
from hoopledger.llm.embeddings import near_duplicate_vectors
from hoopledger.llm.jaccard import near_duplicate_clusters
from hoopledger.llm.language_model import KatzModel
from hoopledger.llm.mixing import mix_sources
from hoopledger.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from hoopledger.llm.secret_scan import PATTERNS, SecretScanner
from hoopledger.llm.sharding import assign_shards
from hoopledger.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from hoopledger.llm.url_examples import generate_training_examples
from hoopledger.llm.urls import ALLOW, BLOCK, UrlRule, UrlFilter

SHARDS = 40
QUALITY_METADATA = ("n_chars",)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Uses the CRC32 of its decimal id so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size. Identical texts share a shard."""
    return assign_shards(
        read(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained on 90% of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = KatzModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.summary.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_clusters(read(spark, data_dir, "documents"))


def poisson_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on labels from an 80% split of the ids."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = ToxicityClassifier.fit(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(model.score(docs), held_out, TOXICITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate each document's 13-word overlaps with benchmark items, allowing up to two substitutions."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read(spark, data_dir, "benchmark")).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster within its label, at a cosine similarity of 0.98."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    docs = read(spark, data_dir, "documents")
    return (
        SecretScanner.fit(docs)
        .scan(docs, whole_matches=True)
        .select(
            "doc_id",
            *(
                size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
                for kind in PATTERNS
            ),
            sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
            format_spans(col("secrets")).alias("spans"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on the built-in examples."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return (
        UrlFilter.fit(generate_training_examples(spark))
        .judge(pages, URL_RULES)
        .drop("url")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels from a 75% split of the ids."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = QualityClassifier.fit(
        docs, read(spark, data_dir, "labels").filter(~held_out), QUALITY_METADATA
    )
    return _predictions(model.score(docs), held_out, QUALITY_THRESHOLD)


def _predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
