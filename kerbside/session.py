"""Spark session defaults, and helpers for running work inside a session."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings affect performance only: every job returns the same rows without them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # One load generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Local mode has no cluster manager to allocate resources.
LOCAL_MODE_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
}

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("kerbside")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_MODE_DEFAULTS)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all tasks share the driver's local filesystem."""
    return spark.sparkContext.master.startswith("local")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap the whole-stage codegen method size, unless the session already sets a limit.

    The JVM does not JIT-compile methods above 8000 bytes. A stage that reads 21 string fields
    exceeds that and runs at half speed. This setting does not affect results.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, "8000")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave cores idle.

    Waits for all actions to finish before returning the results or raising the first failure.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
