"""Spark session setup and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split inputs of only a few megabytes across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    If ``master`` is omitted, ``spark-submit`` determines it. The library works with any
    session; results do not depend on the configuration set here.
    """
    builder = SparkSession.builder.appName("balancete")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to make use of idle executors.

    Waits for all steps to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
