"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

The data directory holds the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Every stage takes the
session, the previous stage's output and that directory. All stages except the last preserve the input columns.
See each stage's operator for how it handles null text, duplicate rows, column name collisions and empty tables.

    spark-submit corpus_pipeline.py DATA SHARDS
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopledger.llm.decontamination import drop_contaminated
from hoopledger.llm.jaccard import drop_near_duplicates
from hoopledger.llm.mixing import mix_sources
from hoopledger.llm.quality import QualityClassifier
from hoopledger.llm.queries import QUALITY_METADATA, SHARDS, read
from hoopledger.llm.rows import unwrap_rows, wrap_rows
from hoopledger.llm.sharding import assign_shards, write_shards
from hoopledger.session import build_session
from hoopledger.sources.scratch import IntermediateTables, materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a quality classifier and keep documents scoring at least 0.7. Keep all documents if there are no labels."""
    model = QualityClassifier.fit(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels"),
        QUALITY_METADATA,
    )
    return model.keep_good(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by sqrt(size). Upsampled documents keep their id."""
    required_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    return unwrap_rows(mix_sources(wrap_rows(docs, **required_columns)))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign rows to shards, adding the ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and released once the next is written."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with IntermediateTables(spark) as intermediates:
        docs = intermediates.write(
            first_stage(spark, read(spark, data_dir, "documents"), data_dir)
        )
        for _, stage in middle_stages:
            previous_docs, docs = docs, intermediates.write(
                stage(spark, docs, data_dir)
            )
            intermediates.release(previous_docs)
        return materialize(last_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training shards."
    )
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("shards", help="new folder for the result")
    arguments = parser.parse_args()
    write_shards(
        run(build_session("corpus-pipeline"), arguments.data), arguments.shards
    )
