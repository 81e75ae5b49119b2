"""Helpers for creating and configuring Spark sessions and submitting concurrent jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The jobs build many plans from the same expressions: cache the generated code, share it with
    # sessions cloned by streaming queries, and skip per-expression Python call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lookup joins use no broadcast hints. Spark broadcasts tables under this threshold, and
    # otherwise splits skewed partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("matchmart")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def choose_partition_count(spark: SparkSession, num_data_partitions: int) -> int:
    """Choose a partition count for cached data or state that AQE cannot coalesce later.

    Uses ``num_data_partitions`` or one partition per core, whichever is larger, capped at the
    session's shuffle partition count.
    """
    target_partitions = max(num_data_partitions, spark.sparkContext.defaultParallelism)
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def clone_session_without_aqe(
    spark: SparkSession, num_data_partitions: int
) -> SparkSession:
    """Clone the session with AQE disabled, so a long chain of shuffles runs as a single job.

    AQE would otherwise pause to re-plan after each shuffle. The shuffle partition count is set to
    ``num_data_partitions``, with a minimum of 1 and capped at the original session's setting.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(
        SHUFFLE_PARTITIONS,
        min(max(num_data_partitions, 1), int(spark.conf.get(SHUFFLE_PARTITIONS))),
    )
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, overrides: Mapping[str, str], defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``overrides``, plus any ``defaults`` that the session has not set."""
    with _settings_lock:
        original_values = {
            name: spark.conf.get(name, None) for name in (*defaults, *overrides)
        }
        unset_defaults = {
            name: value
            for name, value in defaults.items()
            if original_values[name] is None
        }
        applied = {**unset_defaults, **overrides}
        try:
            for name, value in applied.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in applied:
                if original_values[name] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_values[name])


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a default for an unset setting until the last thread using it exits the context."""
    ref_key = (spark, name)
    with _defaults_lock:
        should_apply = (
            ref_key in _default_ref_counts or spark.conf.get(name, None) is None
        )
        if should_apply:
            spark.conf.set(name, value)
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if should_apply:
            with _defaults_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently to avoid idle executors, returning results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
