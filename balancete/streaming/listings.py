"""Stream processing for fetched directory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balancete.plans import listings
from balancete.plans.listings import FILE_KEY
from balancete.sources.tables import Table
from balancete.streaming.sink import MicroBatch, start


def queue_new_files(
    pages_df: DataFrame,
    downloaded_df: DataFrame,
    queue: Table,
    year: int | None = None,
    trigger_interval: str | None = None,
    remote_folders: listings.RemoteFolders = listings.RemoteFolders(),
) -> StreamingQuery:
    """Append each target file to the download queue when first seen, unless already downloaded."""
    target_pages_df = listings.filter_target_listings(pages_df, year, remote_folders)
    links_df = listings.extract_file_links(listings.parse_listings(target_pages_df))
    queue.create(links_df.select(*FILE_KEY, "link", "year").schema)

    def enqueue_batch(batch: MicroBatch) -> None:
        known_files_df = downloaded_df.select(*FILE_KEY).union(
            queue.read().select(*FILE_KEY)
        )
        batch.append_once(
            listings.find_pending_files(batch.rows, known_files_df), queue
        )

    return start(links_df, queue, enqueue_batch, trigger_interval)
