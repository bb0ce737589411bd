"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from __future__ import annotations

import functools
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A single refresh or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Performance tuning only; results don't depend on these. Cluster settings take precedence.
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a hash join when AQE finds a dimension's partitions small, to avoid sorting the facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM won't JIT-compile longer methods; with this limit Spark generates several short ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Fact rows are mostly hex digits, which the default codec fails to compress.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session; master, memory and partition counts are left to ``spark-submit``."""
    conf = {**STARTUP_CONF, **(settings or {})}
    spark = SparkSession.builder.appName("tillhouse").config(map=conf).getOrCreate()
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for all items concurrently, so small tables use cores that large ones leave idle.

    The threads inherit the caller's job group, so cancelling it cancels them all. An exception is
    raised only after every job has finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``job`` across threads: the first caller runs it and the rest wait for its result."""
    lock = threading.Lock()
    cached_job = functools.cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, shipping them with the tasks that call them.

    Executors then need numpy and pandas installed, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
