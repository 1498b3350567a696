"""Helpers that run independent Spark jobs concurrently to improve executor utilization."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10


def get_job_concurrency(spark: SparkSession, tasks_per_job: int) -> int:
    """Return the number of concurrent jobs needed to saturate the cores. More would only increase memory use."""
    return min(
        math.ceil(2 * spark.sparkContext.defaultParallelism / max(tasks_per_job, 1)),
        MAX_CONCURRENT_JOBS,
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Tree training runs many short, sequential Spark jobs and leaves executors idle between them;
    training several models at once uses that idle time. The threads inherit the caller's job group,
    so cancelling the group stops them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return run_concurrently(spark, lambda step: step(), steps)
