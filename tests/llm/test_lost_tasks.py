"""Tests that operator results are unchanged when tasks are killed mid-run and retried."""

import threading
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

import corpus_pipeline
from shelftime.llm import plans
from tests.helpers import assert_same_rows

JOBS = [
    corpus_pipeline.run,
    plans.suffix_tree_scores,
    plans.vector_sharding,
    plans.token_matrices,
    plans.site_boilerplate,
    plans.sentencepiece_round_trip,
]
# How far past the last killed task attempt ID to scan for running tasks.
HORIZON = 200


@contextmanager
def inject_task_failures(spark, every):
    """Kill about one in ``every`` running tasks and yield the list of killed task attempt IDs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    killed_ids = []
    jvm_sc = sc._jsc.sc()
    start_id = (
        sc.parallelize([0], 1).map(lambda _: TaskContext.get().taskAttemptId()).first()
    )

    def kill_tasks():
        last_id = start_id
        while not stop_event.wait(0.01):
            for attempt_id in range(last_id + every, last_id + HORIZON, every):
                if jvm_sc.killTaskAttempt(attempt_id, False, "lost for the test"):
                    killed_ids.append(last_id := attempt_id)

    killer_thread = threading.Thread(target=kill_tasks)
    killer_thread.start()
    try:
        yield killed_ids
    finally:
        stop_event.set()
        killer_thread.join()


@pytest.mark.market
def test_results_are_unchanged_after_task_retries(spark, market_dir, pool):
    def collect_rows(job):
        return [*zip(*job(spark, market_dir).toArrow().to_pydict().values())]

    expected = [*pool.map(collect_rows, JOBS)]
    with inject_task_failures(spark, every=5) as killed_ids:
        actual = [*pool.map(collect_rows, JOBS)]
    assert len(killed_ids) >= len(JOBS)
    for actual_rows, expected_rows in zip(actual, expected):
        assert_same_rows(actual_rows, expected_rows)
