"""Queries for the source sites' directory listings and for download planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.jobs.downloads import write_plan
from balancete.plans import listings
from balancete.queries.defaults import AS_OF
from balancete.schema import LEDGER_FOLDER, REGISTRY_FOLDER
from balancete.sources.dataset import Dataset


def download_plan(
    spark: SparkSession,
    folder: str,
    year: int = AS_OF.year,
    ledger_listing: str = LEDGER_FOLDER,
    registry_listing: str = REGISTRY_FOLDER,
) -> DataFrame:
    """Write the list of ledger archives and registry files that are pending download."""
    dataset = Dataset(spark, folder)
    remote_folders = listings.RemoteFolders(ledger_listing, registry_listing)
    plan = write_plan(
        dataset.pages,
        dataset.held_files,
        dataset.target("download_plan"),
        year,
        remote_folders,
    )
    return plan.drop("destination")


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the links from every fetched page as absolute URLs."""
    return listings.extract_page_links(Dataset(spark, folder).pages)


def links_per_listing(
    spark: SparkSession, folder: str, year: int = AS_OF.year
) -> DataFrame:
    """Count the links in each target listing, flagging empty listings and failed fetches."""
    return listings.count_links(
        listings.get_latest_listings(Dataset(spark, folder).pages, year)
    )


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect files added or removed between consecutive fetches of a listing."""
    return listings.detect_file_changes(Dataset(spark, folder).pages)


def stale_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find downloaded files that are stale or incomplete and must be downloaded again."""
    dataset = Dataset(spark, folder)
    return listings.find_stale_files(dataset.pages, dataset.held_files)


def listing_crawl_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listing's crawl depth, in link hops from a root page."""
    return listings.compute_crawl_depths(Dataset(spark, folder).pages)
