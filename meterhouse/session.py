"""Spark session configuration and job submission helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results: every job also runs on an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task writes few month partitions, so it can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Trip records compress so well that even a megabyte justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    # Records take ten times their on-disk size in memory, where each task sorts its entire input.
    "spark.sql.files.maxPartitionBytes": "16m",
    # The same applies to shuffle partitions, which each task sorts and then aggregates.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Leave ``master`` unset under spark-submit."""
    config = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("meterhouse").config(map=config)
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``TUNING_DEFAULTS`` that are not already set and return the same session."""
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_stopped(spark: SparkSession) -> bool:
    """Return whether the session's SparkContext has been stopped."""
    return spark.sparkContext._jsc is None


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently and return the results in order.

    The first failure is raised only after all actions have finished, so no writes are still in
    progress when the caller resumes.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
