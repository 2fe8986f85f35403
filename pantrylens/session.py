"""Spark session setup for the CLI and helpers for sharing a session. Jobs give the same results in any session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Splitting a skewed join partition is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs keep every event id in state, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Iterative jobs run the same generated code many times; the default cache is too small to keep it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Required for predicate pushdown to Python data sources.
    "spark.sql.python.filterPushdown.enabled": "true",
}

# Threads share a session, so overrides are reference counted and a setting is restored only when the last one exits.
_OVERRIDE_LOCK = Lock()
_OVERRIDE_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_VALUES: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` under ``spark-submit``, which sets the master URL itself.
    """
    builder = SparkSession.builder.appName("pantrylens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def borrowed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block, then restore its original value."""
    override_key = spark, name
    with _OVERRIDE_LOCK:
        if not _OVERRIDE_REF_COUNTS[override_key]:
            _ORIGINAL_VALUES[override_key] = spark.conf.get(name, None)
        spark.conf.set(name, value)
        _OVERRIDE_REF_COUNTS[override_key] += 1
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            _OVERRIDE_REF_COUNTS[override_key] -= 1
            if not _OVERRIDE_REF_COUNTS[override_key]:
                del _OVERRIDE_REF_COUNTS[override_key]
                if (original_value := _ORIGINAL_VALUES.pop(override_key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that one step's small stages can use executors another leaves idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
