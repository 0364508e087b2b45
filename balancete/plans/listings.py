"""Discovery of published files in fetched directory listings.

``pages`` has one row per fetch: ``fetch_id``, ``url``, ``fetched_at``, ``http_status`` and
``html``. ``downloaded`` lists the files downloaded so far by ``folder`` and ``file_name``.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    split_part,
    transform,
    when,
)

from balancete.functions import urls
from balancete.functions.columns import any_of
from balancete.functions.html import anchor_hrefs, anchor_tail_texts
from balancete.operators.graph import compute_hop_distances
from balancete.operators.ordered import OrderedRows
from balancete.operators.ranking import first_per_group
from balancete.schema import LEDGER_FOLDER, REGISTRY_FOLDER
from balancete.scratch import stage
from balancete.sources.folders import ARCHIVE_SUFFIX, DELIMITED_SUFFIX

FILE_KEY = ("folder", "file_name")

# Download archives for the current year and the previous two.
YEARS_TO_DOWNLOAD = 3

# Matches the timestamp and size in bytes that follow a file link in a listing.
_TIME_AND_SIZE_PATTERN = r"\A +((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d) +(\d+)(?!\S)"


class RemoteFolders(NamedTuple):
    """Ledger and registry folder names on the source sites. Local folder names are unaffected."""

    ledger: str = LEDGER_FOLDER
    registry: str = REGISTRY_FOLDER


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per link in each successful fetch, with its absolute URL and position."""
    links = pages.where(_is_successful_fetch()).select(
        "fetch_id", "url", posexplode(_extract_links())
    )
    position = (col("pos") + 1).alias("position")
    return links.select("fetch_id", position, "url", col("col").alias("link"))


def filter_target_listings(
    pages: DataFrame, year: int | None = None, remote: RemoteFolders = RemoteFolders()
) -> DataFrame:
    """Filter to the listing fetches needed for a download in ``year`` (default: current year).

    Adds the destination ``folder``, the expected file ``suffix`` and the listing's ``year``,
    which is null for the registry.
    """
    year = year or date.today().year
    url = col("url")
    is_ledger = any_of(
        url.endswith(f"/{remote.ledger}/{year - n}/") for n in range(YEARS_TO_DOWNLOAD)
    )
    return pages.where(is_ledger | url.endswith(f"/{remote.registry}/")).withColumns(
        {
            "folder": when(is_ledger, LEDGER_FOLDER).otherwise(REGISTRY_FOLDER),
            "suffix": when(is_ledger, ARCHIVE_SUFFIX).otherwise(DELIMITED_SUFFIX),
            "year": when(is_ledger, split_part(url, lit("/"), lit(-2)).try_cast("int")),
        }
    )


def get_latest_listings(
    pages: DataFrame, year: int | None = None, remote: RemoteFolders = RemoteFolders()
) -> DataFrame:
    """Return the latest fetch of each target listing, parsed by ``parse_listings``."""
    return parse_listings(
        _get_latest_fetches(filter_target_listings(pages, year, remote))
    )


def parse_listings(target_listings: DataFrame) -> DataFrame:
    """Parse the HTML from ``filter_target_listings`` into ``links``, empty when ``failed``."""
    failed = ~coalesce(_is_successful_fetch(), lit(False))
    links = coalesce(when(_is_successful_fetch(), _extract_links()), array())
    return target_listings.select(
        "url", "folder", "suffix", "year", failed.alias("failed"), links.alias("links")
    )


def count_links(listings: DataFrame) -> DataFrame:
    """Count the links and files in each listing from ``get_latest_listings``."""
    files = F.filter("links", lambda link: link.endswith(col("suffix")))
    return listings.select(
        "url",
        "year",
        "failed",
        size("links").cast("bigint").alias("n_links"),
        size(files).cast("bigint").alias("n_files"),
        (size("links") == 0).alias("is_empty"),
    )


def extract_file_links(listings: DataFrame) -> DataFrame:
    """Return one row per link that ends in the listing's ``suffix``, with its ``file_name``."""
    links = listings.select("*", posexplode_outer("links").alias("position", "link"))
    return links.where(col("link").endswith(col("suffix"))).select(
        "folder",
        urls.file_name(col("link")).alias("file_name"),
        "link",
        "year",
        "url",
        (col("position") + 1).alias("position"),
    )


def find_pending_files(links: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Pick one ``extract_file_links`` row per undownloaded file, preferring the latest year."""
    deduplicated = first_per_group(
        links, FILE_KEY, [desc("year"), "url", "position", "link"]
    )
    return deduplicated.join(downloaded, list(FILE_KEY), "left_anti").select(
        *FILE_KEY, "link", "year"
    )


def detect_file_changes(pages: DataFrame) -> DataFrame:
    """Detect files ``added`` or ``removed`` between consecutive successful fetches of each URL."""
    files = F.filter(
        _extract_links(),
        lambda link: link.endswith(ARCHIVE_SUFFIX) | link.endswith(DELIMITED_SUFFIX),
    )
    fetches = pages.where(_is_successful_fetch() & col("html").isNotNull())
    fetches = stage(
        fetches.select("fetch_id", "url", "fetched_at", files.alias("files"))
    )
    history = OrderedRows.of(fetches, order=["fetched_at", "fetch_id"], keys=["url"])
    differences = create_map(
        lit("added"),
        array_except("files", "files_before"),
        lit("removed"),
        array_except("files_before", "files"),
    )
    return (
        history.with_previous("files_before", col("files"))
        .rows.select("*", explode(differences).alias("change", "links"))
        .select(
            "fetch_id", explode("links").alias("link"), "url", "fetched_at", "change"
        )
    )


def find_stale_files(
    pages: DataFrame, downloaded: DataFrame, remote: RemoteFolders = RemoteFolders()
) -> DataFrame:
    """Find downloaded files listed as newer (``outdated``) or another size (``wrong_size``)."""
    url = col("url")
    folder = when(url.contains(f"/{remote.ledger}/"), LEDGER_FOLDER).when(
        url.contains(f"/{remote.registry}/"), REGISTRY_FOLDER
    )
    listings = _get_latest_fetches(
        pages.where(_is_successful_fetch() & folder.isNotNull())
    )
    anchors = arrays_zip(
        _extract_links().alias("link"), anchor_tail_texts(col("html")).alias("trailer")
    )
    entries = listings.select(folder.alias("folder"), inline(anchors)).select(
        "folder",
        urls.file_name(col("link")).alias("file_name"),
        regexp_extract("trailer", _TIME_AND_SIZE_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .alias("listed_at"),
        regexp_extract("trailer", _TIME_AND_SIZE_PATTERN, 2)
        .try_cast("bigint")
        .alias("listed_size"),
    )
    latest_entries = first_per_group(
        entries.dropna(), FILE_KEY, [desc("listed_at"), desc("listed_size")]
    )
    reason = when(col("listed_at") > col("saved_at"), "outdated").when(
        col("size_bytes") != col("listed_size"), "wrong_size"
    )
    return (
        downloaded.join(latest_entries, list(FILE_KEY))
        .select(
            *FILE_KEY, reason.alias("reason"), "size_bytes", "listed_size", "listed_at"
        )
        .dropna(subset="reason")
    )


def compute_crawl_depths(pages: DataFrame) -> DataFrame:
    """Compute the minimum number of hops from any root URL to each URL; null if unreachable."""
    best_fetches = first_per_group(
        pages, ["url"], [_is_successful_fetch().desc(), *_latest_first_order()]
    )
    targets = array_distinct(transform(_extract_links(), urls.without_fragment))
    nodes = best_fetches.select(
        col("url").alias("node"),
        when(_is_successful_fetch(), targets).alias("targets"),
        urls.is_root_url(col("url")).alias("is_start"),
    )
    return compute_hop_distances(nodes).withColumnRenamed("node", "url")


def _is_successful_fetch() -> Column:
    return col("http_status") < 400


def _latest_first_order() -> list[Column]:
    return [desc("fetched_at"), desc("fetch_id")]


def _get_latest_fetches(pages: DataFrame) -> DataFrame:
    return first_per_group(pages, ["url"], _latest_first_order())


def _extract_links() -> Column:
    hrefs = anchor_hrefs(col("html"))
    return transform(hrefs, lambda href: urls.resolve_link(col("url"), href))
