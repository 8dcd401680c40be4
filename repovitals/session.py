"""SparkSession helpers: session creation, size estimates and concurrent job submission."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library works in any session."""
    builder = SparkSession.builder.appName("repovitals").config(
        map=_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently.

    With dynamic allocation, executors may not have started yet, so the shuffle partition count
    is used instead.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return spark.sparkContext.defaultParallelism


def get_int_setting(
    spark: SparkSession, name: str, default: int, least: int = 1
) -> int:
    """Read a library setting from the session config and validate it as an integer >= ``least``."""
    value = spark.conf.get(name, str(default))
    if not value.strip().isdecimal() or int(value) < least:
        expected = "a positive integer" if least else "0 or a positive integer"
        raise ValueError(f"{name} must be {expected}, not {value!r}")
    return int(value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It greatly overstates joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as it finishes.

    Otherwise they stay on executor disks until the driver's next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def in_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run the block's jobs, including those from threads it starts, in a fair scheduler pool.

    Pools get equal shares of the cores if ``spark.scheduler.mode`` is ``FAIR``.
    """
    previous_pool = spark.sparkContext.getLocalProperty(_SCHEDULER_POOL_PROPERTY)
    spark.sparkContext.setLocalProperty(_SCHEDULER_POOL_PROPERTY, name)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCHEDULER_POOL_PROPERTY, previous_pool)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], limit: int = 8
) -> list[T]:
    """Run independent steps in a thread pool so that their Spark jobs can use idle cores.

    On failure or interrupt, running steps are allowed to finish and pending ones are cancelled.
    """
    failed = threading.Event()

    def run_step(step: Callable[[], T]) -> T | None:
        # After a failure, the worker thread picks up the next step before the caller can cancel it.
        if failed.is_set():
            return None
        try:
            return step()
        except BaseException:
            failed.set()
            raise

    pool = ThreadPoolExecutor(limit, "repovitals")
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
