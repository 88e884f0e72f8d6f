"""Spark session setup and helpers for running independent actions in parallel."""

import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The executor and Python worker each buffer a batch and its result, and retain that memory. Spark defaults to 64m.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A run generates several hundred classes; evicted ones would need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column costs more than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_PARALLEL_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_conf_override_lock = threading.RLock()


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``spark-submit`` sets the master if none is given."""
    builder = SparkSession.builder.appName("coverlift")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        # The default of 200 partitions would overload a single machine, especially with streaming state stores.
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config values and restore them on exit. A lock serialises overrides across threads."""
    with _conf_override_lock:
        original_conf = {name: spark.conf.get(name, None) for name in conf}
        try:
            for name, value in conf.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark action per item concurrently and return the results in input order.

    Independent writes and model fits leave executors idle between stages, so running them concurrently
    improves utilisation. The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def in_tasks(function: Callable) -> Callable:
    """Add the library to the ``PYTHONPATH`` of local Python workers and return ``function`` unchanged.

    Remote workers receive the library through ``--py-files``.
    """
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[1])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return function
