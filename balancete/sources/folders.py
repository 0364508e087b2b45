"""Listings of download folders as DataFrames with one row per file.

Each row has a ``path`` relative to the folder and a ``modified_at`` timestamp. The file's bytes
are either inline in ``content`` or at the URI in ``location``. Listings return locations without
reading the files, so a load can skip already ingested files before opening them, and no file has
to fit in memory or in a single Spark value.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.filesystem import HadoopPath
from balancete.scratch import stage
from balancete.session import get_shuffle_partitions
from balancete.sources.file_tasks import list_folders

ARCHIVE_SUFFIX = ".zip"
DELIMITED_SUFFIX = ".csv"

_ENTRY_SCHEMA = (
    "path string, modified_at timestamp_ntz, location string, is_folder boolean"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a recursive snapshot of a folder's files. A missing folder is treated as empty.

    Listing runs in tasks because Spark's built-in listing skips names starting with ``_`` or ``.``.
    """
    top_level_df = stage(
        _list_top_level_entries(spark.range(1, numPartitions=1), folder)
    )
    subfolders_df = top_level_df.where("is_folder")
    if subfolders_df.isEmpty():
        return _filter_files(top_level_df)
    nested_df = _list_entries(
        subfolders_df.repartition(get_shuffle_partitions(spark), "path"), recursive=True
    )
    return _filter_files(top_level_df.union(stage(nested_df)))


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's top-level files as they arrive, regardless of name or age.

    The folder is listed on each trigger, and a file is re-emitted only if it was modified. Files
    must appear atomically, so download them under another suffix and then rename them.
    """
    trigger_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return _filter_files(_list_top_level_entries(trigger_df, folder)).dropDuplicates(
        ["path", "modified_at"]
    )


def file_stream_options(max_files_per_trigger: int | None) -> dict[str, str]:
    """Return file stream options with an optional rate limit and no effective file age limit."""
    rate_limit = (
        {"maxFilesPerTrigger": str(max_files_per_trigger)}
        if max_files_per_trigger
        else {}
    )
    return {"maxFileAge": "100000d", **rate_limit}


def is_top_level_with_suffix(suffix: str) -> Column:
    """Return a predicate matching top-level files that end with ``suffix`` (case-sensitive)."""
    return col("path").endswith(suffix) & ~col("path").contains("/")


def _list_top_level_entries(trigger_df: DataFrame, folder: str) -> DataFrame:
    uri = HadoopPath(trigger_df.sparkSession, folder).uri()
    root_df = trigger_df.select(lit("").alias("path"), lit(uri).alias("location"))
    return _list_entries(root_df, recursive=False)


def _list_entries(folders_df: DataFrame, recursive: bool) -> DataFrame:
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    list_entries = partial(list_folders, recursive, to_arrow_schema(schema))
    return folders_df.select("path", "location").mapInArrow(list_entries, schema)


def _filter_files(entries_df: DataFrame) -> DataFrame:
    return entries_df.where(~col("is_folder")).drop("is_folder")
