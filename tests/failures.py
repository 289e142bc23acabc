"""Fault injection for simulating cluster failures in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

POLL_SECONDS = 0.02


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Report the worker holding all shuffle output as lost to the scheduler, once per job.

    Running tasks then hit fetch failures, and completed stages are recomputed.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> int:
        affected_jobs: set[int] = set()
        while not stop_event.wait(POLL_SECONDS):
            active_jobs = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                affected_jobs |= active_jobs
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
        return len(affected_jobs)

    with ThreadPoolExecutor(1) as pool:
        n_affected_future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert n_affected_future.result() > 0
