"""Spark sessions, the settings that the library depends on, and concurrent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings required by the jobs that parse JSON.
JSON_SETTINGS = {
    # Allow duplicate keys in a JSON object; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A Bronze page may be 2 MB of text. The default 4096-row batch overflows the Parquet reader.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}

# Performance tuning. These settings don't affect results, and no operator sets them.
TUNING_SETTINGS = {
    # Split skewed join partitions even at the cost of an extra shuffle, and use low thresholds:
    # document lines compress so well that 16 MB of shuffle data takes several seconds to process.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Prefer a shuffled hash join to a sort-merge join if every dimension partition is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Otherwise a cached micro-batch, however small, is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. ``master`` defaults to the spark-submit value."""
    defaults = {
        **JSON_SETTINGS,
        **TUNING_SETTINGS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Builds and streams repeatedly reuse the same few hundred generated classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("saleslake").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to an existing session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in the order of ``inputs``. All actions finish before an error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in inputs
        ]
    return [future.result() for future in futures]
