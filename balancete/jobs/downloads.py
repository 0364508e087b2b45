"""Jobs for planning downloads and extracting downloaded archives."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct

from balancete.filesystem import HadoopPath
from balancete.operators.lookup import LookupTable
from balancete.plans import listings
from balancete.scratch import stage, temporary_stages
from balancete.session import run_concurrently
from balancete.sources.delimited import map_files
from balancete.sources.file_tasks import unpack_members
from balancete.sources.folders import (
    ARCHIVE_SUFFIX,
    DELIMITED_SUFFIX,
    is_top_level_with_suffix,
)
from balancete.sources.tables import Table, overwrite_table

log = logging.getLogger(__name__)

EMPTY_LISTINGS = "empty_listings"

_UNPACKED_SCHEMA = """
    member string, size_bytes bigint, encoding string, sha256 string, unpacked_path string
"""


@temporary_stages()
def write_plan(
    pages: DataFrame,
    held: DataFrame,
    plan: Table,
    year: int | None = None,
    remote: listings.RemoteFolders = listings.RemoteFolders(),
) -> DataFrame:
    """Write the ``link`` and ``destination`` of every download pending as of ``year``.

    ``year`` defaults to the current year. Listings that failed or have no links do not fail the
    job; they are written to the plan's companion table ``empty_listings``.
    """
    latest_df = stage(listings.get_latest_listings(pages, year, remote))

    def write_empty_listings() -> None:
        empty_listings_table = plan.companion(EMPTY_LISTINGS)
        if n_empty := empty_listings_table.replace(
            listings.count_links(latest_df).where("is_empty")
        ):
            log.warning(
                "%d listings failed or have no links: %s",
                n_empty,
                empty_listings_table.path,
            )

    def write_pending_files() -> None:
        pending_df = listings.find_pending_files(
            listings.extract_file_links(latest_df), held
        )
        plan.replace(
            pending_df.withColumn("destination", concat_ws("/", *listings.FILE_KEY))
        )

    run_concurrently(plan.spark, write_empty_listings, write_pending_files)
    return plan.read()


@temporary_stages()
def unpack(files: DataFrame, output: str) -> DataFrame:
    """Extract the ``.csv`` members of all archives as UTF-8 files under ``output/files``.

    Returns the table ``output/members``, which records each member's ``unpacked_path`` and sets
    ``is_copy`` if its content duplicates an earlier member. Corrupt archives are listed in the
    table ``output/corrupt_archives``.
    """
    spark = files.sparkSession
    folder_uri = HadoopPath(spark, f"{output}/files").uri()
    extract_members = partial(
        unpack_members, member_suffix=DELIMITED_SUFFIX, output_uri=folder_uri
    )
    results_df = stage(
        map_files(
            files.where(is_top_level_with_suffix(ARCHIVE_SUFFIX)),
            extract_members,
            _UNPACKED_SCHEMA,
        )
    )

    corrupt_table = Table(spark, f"{output}/corrupt_archives")
    errors_df = results_df.where(col("fault").isNotNull()).select(
        "source_file", "detail"
    )
    if n_corrupt := corrupt_table.replace(errors_df):
        log.warning("%d archives are corrupt: %s", n_corrupt, corrupt_table.path)

    members_df = results_df.where(col("fault").isNull()).drop(
        "modified_at", "fault", "detail"
    )
    member_key = struct("source_file", "member")
    first_member_by_hash = LookupTable(
        members_df.groupBy("sha256").agg(F.min(member_key).alias("original")), "sha256"
    )
    flagged_df = first_member_by_hash.attach(members_df).select(
        *members_df.columns, (member_key != col("original")).alias("is_copy")
    )
    return overwrite_table(flagged_df, Table(spark, f"{output}/members"))
