"""Helpers for running independent Spark jobs concurrently, so small jobs do not leave cores idle."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all ``jobs`` in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def memoize(job: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``job`` once and caches its result."""
    cached_job, lock = cache(job), threading.Lock()

    def wrapper() -> Result:
        with lock:
            return cached_job()

    return wrapper
