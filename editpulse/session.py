"""SparkSession setup for the CLI, and helpers for sharing a session between jobs."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Omit stage IDs from generated class names so that iterative jobs compile each class only once.
CODEGEN_REUSE_CONFIG = {"spark.sql.codegen.useIdInClassName": "false"}

# Unlike the legacy INT96 default, these timestamps are compact and have usable Parquet statistics.
TIMESTAMP_MICROS_CONFIG = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Let each task keep up to this many partition writers open instead of sorting its rows first.
CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# None of these settings affects query results.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **CODEGEN_REUSE_CONFIG,
    **TIMESTAMP_MICROS_CONFIG,
}

# Prevents a thread from mistaking another thread's temporary overrides for the original config.
_config_lock = threading.RLock()

# Number of active ``preferring`` blocks per (session, config key).
_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(app_name: str = "editpulse") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONFIG)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the state partition count, capped in local mode, where exceeding the cores won't help."""
    configured_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        return min(configured_count, spark.sparkContext.defaultParallelism)
    return configured_count


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    The config lock is held for the whole block, so start a stream inside it but await it outside.
    """
    with _config_lock:
        previous_config = {key: spark.conf.get(key, None) for key in config}
        try:
            for key, value in config.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_config.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset SQL settings. These must not affect query results.

    Other threads are not blocked. They share the settings until the last block using them exits.
    """
    with _config_lock:
        keys = [
            k
            for k in config
            if (spark, k) in _config_ref_counts or spark.conf.get(k, None) is None
        ]
        for key in keys:
            spark.conf.set(key, config[key])
            _config_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _config_lock:
            for key in keys:
                _config_ref_counts[spark, key] -= 1
                if not _config_ref_counts[spark, key]:
                    del _config_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so that stragglers overlap with other work."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
