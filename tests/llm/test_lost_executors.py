"""Test that multi-shuffle operators return the same rows when lost shuffle output is recomputed."""

import threading
from contextlib import contextmanager
from functools import partial

from hoopledger.llm import queries
from hoopledger.session import run_concurrently
from tests.helpers import assert_same_rows, collect_sorted_rows

SHUFFLE_QUERIES = (
    queries.minimax_shards,
    queries.katz_scores,
    queries.jaccard_classes,
    queries.poisson_mixture,
    queries.benchmark_leaks,
    queries.embedding_duplicates,
)


@contextmanager
def losing_shuffle_files(spark):
    """Repeatedly simulate losing the worker with all shuffle files; yield a list filled with retried stage IDs on exit.

    Each job is disrupted at most once, so that none exhausts its retries.
    """
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    first_stage_id = context.dagScheduler().nextStageId()
    stop_event = threading.Event()
    retried_stage_ids = []

    def simulate_worker_loss():
        disrupted_job_ids = set()
        while not stop_event.wait(0.1):
            if (
                active_job_ids := tracker.getActiveJobsIds()
            ) and disrupted_job_ids.isdisjoint(active_job_ids):
                context.dagScheduler().workerRemoved("worker", host, "made-up loss")
                disrupted_job_ids.update(active_job_ids)

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            range(first_stage_id, context.dagScheduler().nextStageId()),
        ),
    )
    retried_stage_ids.extend(
        stage.stageId for stage in stages if stage.currentAttemptId
    )


def test_shuffle_file_loss_does_not_change_results(spark, sample_dir):
    def run_query(query):
        return collect_sorted_rows(query(spark.newSession(), sample_dir))

    runs = [partial(run_query, query) for query in SHUFFLE_QUERIES]
    baseline_results = run_concurrently(spark, *runs)
    with losing_shuffle_files(spark) as retried_stage_ids:
        recovered_results = run_concurrently(spark, *runs)
    assert retried_stage_ids
    for actual, expected in zip(recovered_results, baseline_results):
        assert_same_rows(actual, expected)
