"""Stream files from a landing folder and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import StructType

from hoopledger.ingest.box_scores import require_file_columns, schema_with_sentinels
from hoopledger.schemas import API_RESPONSES
from hoopledger.session import settings
from hoopledger.sources.files import Folder
from hoopledger.sources.store import Store, Transaction


def process_available_box_scores(
    store: Store,
    landing: str,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    max_files: int | None = None,
) -> None:
    """Run ``process_available_batches`` on box-score files, oldest first and at most ``max_files`` per micro-batch.

    Each row includes its source ``file`` and ``landed_at`` timestamp. If any file in a batch is missing a required
    column, the job fails before applying that batch.
    """

    def validate_and_apply(tx: Transaction, batch: DataFrame) -> None:
        require_file_columns(batch)
        apply_batch(tx, batch)

    stream = _read_file_stream(store.spark, landing, schema_with_sentinels(), max_files)
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS landed_at",
    )
    process_available_batches(
        stream.selectExpr("*", *metadata_exprs), store, job_name, validate_and_apply
    )


def read_call_log_stream(
    spark: SparkSession, landing: str, max_files: int | None = None
) -> DataFrame:
    """Read the call-log files in a landing folder as a stream."""
    return _read_file_stream(spark, landing, API_RESPONSES.ddl, max_files)


def process_available_batches(
    stream: DataFrame,
    store: Store,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the job's last run, one transaction per micro-batch, then stop.

    The batch id is committed with the tables, in the progress marker ``job_name``. If the job fails between that
    commit and Spark's checkpoint, the replayed batch is detected and is not applied again.
    """
    checkpoint = Folder(store.spark, store.path(f"checkpoints/{job_name}"))

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        position = {"stream": checkpoint.read_json("metadata")["id"], "batch": batch_id}
        with store.transaction() as tx:
            if tx.marks.get(job_name) == position:
                # Force evaluation, because a stateful stream only saves state for batches that are evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                tx.marks[job_name] = position
                apply_batch(tx, batch)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_once)
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the caller's config is restored before any work is done.
    with settings(
        stream.sparkSession,
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {},
    ):
        query = writer.option("checkpointLocation", checkpoint.path).start()
    query.awaitTermination()


def simulate_deliveries(
    recorded: DataFrame, landing: str, order_by: Column, num_deliveries: int
) -> Iterator[None]:
    """Write a recorded feed to ``landing`` in roughly equal chunks, split on the non-null integer ``order_by``.

    Yields after each delivery so that the caller can run a job on it.
    """
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = sorted(
        set(recorded.agg(percentile_approx(order_by, quantiles, 100)).first()[0] or [0])
    )[:-1]
    for start, end in zip([None, *boundaries], [*boundaries, None]):
        chunk = recorded if start is None else recorded.filter(order_by > start)
        chunk = chunk if end is None else chunk.filter(order_by <= end)
        chunk.write.mode("append").parquet(landing)
        yield


def _read_file_stream(
    spark: SparkSession, landing: str, schema: StructType | str, max_files: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(landing)
