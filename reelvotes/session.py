"""Utilities for creating a Spark session and sharing it between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Votes compress to a few bytes per row, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark records only average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs generate the same code on every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

# A vote takes about ten bytes in a file or shuffle, and on the order of a hundred once decompressed and hashed.
TASK_BYTES = 8 << 20
# Approximate ratio of shuffle size to input file size for votes.
SHUFFLE_GROWTH = 3
# Maximum partition count at which any session still tracks individual partition sizes and can detect skew.
MAX_SIZED_PARTITIONS = 2000

# Without the lock, overlapping blocks in two threads would restore each other's temporary values.
_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("reelvotes").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for use where Spark cannot choose one at runtime."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sized_tasks(
    spark: SparkSession, input_bytes: int, scale: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so the task count scales with the input.

    Spark sizes tasks by compressed bytes, which assigns many millions of votes to each. Inside the block, scan,
    shuffle and skew-split partitions target ``scale`` times :data:`TASK_BYTES`, unless the session sets a lower limit.
    Only actions run inside the block are affected, and threads that the block waits for must not change settings.
    """
    task_bytes = scale * TASK_BYTES
    min_partitions = min(
        SHUFFLE_GROWTH * input_bytes // task_bytes, MAX_SIZED_PARTITIONS
    )
    if not min_partitions:
        return nullcontext()
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": TASK_BYTES // 8,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
    }
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_conf = {
        key: str(min(limit, as_bytes(spark.conf.get(key, None) or str(limit))))
        for key, limit in limits.items()
    }
    parallelism_conf = {
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        # With Spark's default file open cost, tasks this small would read only two files each.
        "spark.sql.files.openCostInBytes": RECOMMENDED_SETTINGS[
            "spark.sql.files.openCostInBytes"
        ],
    }
    return session_settings(spark, size_conf | parallelism_conf)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument callables with :func:`run_concurrently`."""
    return run_concurrently(spark, lambda step: step(), steps)
