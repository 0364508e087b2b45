"""Staging of intermediate results in the cluster's shared checkpoint folder.

Results that are reused, or that end an iteration of an iterative job, are materialized as
Parquet. Unlike cached data, they survive executor loss and give Spark accurate size statistics
for planning the next step.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from balancete.filesystem import TemporaryFolder
from balancete.session import is_local

Model = TypeVar("Model")

# Small row groups let a large file from one skewed task be split across several read tasks.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

# Dictionary encoding has an unbounded compression ratio; Snappy alone is limited to about 20x.
_SIZE_ESTIMATE_WRITE_OPTIONS = {
    **_SPLITTABLE_WRITE_OPTIONS,
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="balancete-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and return a DataFrame that reads it back."""
    staged_df, _ = _write_to_scratch(df, _SPLITTABLE_WRITE_OPTIONS)
    return staged_df


def stage_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and also return its on-disk size in bytes, for bounding its in-memory size."""
    staged_df, folder = _write_to_scratch(df, _SIZE_ESTIMATE_WRITE_OPTIONS)
    return staged_df, folder.size()


def stage_model(spark: SparkSession, model: Model) -> Model:
    """Save and reload a fitted Spark ML model to drop its training summary.

    A binary classifier's summary references the session, which is no longer serializable once it
    has observed a query. Every table write registers such an observation.
    """
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    try:
        model.write().session(spark).save(folder.path)
        return model.read().session(spark).load(folder.path)
    finally:
        folder.remove()


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data staged within the block on exit. Also usable as a decorator.

    Use this for work that ends in a table write. Data staged outside such a block is retained
    until the application exits, since a DataFrame returned to the caller may still read it.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _write_to_scratch(
    df: DataFrame, options: Mapping[str, str]
) -> tuple[DataFrame, TemporaryFolder]:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    df.write.options(**options).parquet(folder.path)
    if not stack:
        folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path), folder


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/balancete-{spark.sparkContext.applicationId}"
