"""Test listing queries against reference implementations using ``html.parser`` and ``urljoin``."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import datetime

import pytest

from balancete.queries import listings, steps
from tests import brute_force
from tests.brute_force import (
    extract_file_links,
    get_latest_pages,
    extract_links,
    succeeded,
    classify_listing_url,
)
from tests.helpers import assert_same_rows, read_rows


@pytest.fixture
def pages(folder):
    return read_rows(folder, "listing_pages")


@pytest.fixture
def held(folder):
    return {
        (row["folder"], row["file_name"]): row
        for row in read_rows(folder, "held_files")
    }


def test_extract_links(spark, folder, pages):
    expected = [
        (page["fetch_id"], position, page["url"], link)
        for page in pages
        for position, link in enumerate(extract_links(page), 1)
    ]
    assert_same_rows(listings.extract_links(spark, folder), expected)


def test_link_counts(spark, folder, pages):
    expected = []
    for page in (
        page for page in get_latest_pages(pages) if classify_listing_url(page["url"])
    ):
        _, suffix, year = classify_listing_url(page["url"])
        links = extract_links(page)
        n_files = sum(link.endswith(suffix) for link in links)
        expected.append(
            (page["url"], year, not succeeded(page), len(links), n_files, not links)
        )
    assert_same_rows(listings.links_per_listing(spark, folder), expected)
    year_folders = [(url, year) for url, year, *_ in expected if year]
    assert_same_rows(steps.recent_year_folders(spark, folder), year_folders)


def test_select_file_links(spark, folder, pages):
    assert_same_rows(
        steps.select_file_links(spark, folder),
        extract_file_links(get_latest_pages(pages)),
    )


@pytest.mark.parametrize("query", [listings.download_plan, steps.pending_files])
def test_download_plan(spark, folder, pages, held, query):
    expected_plan = {}
    for link in sorted(
        extract_file_links(get_latest_pages(pages)),
        key=lambda link: (-(link[3] or 0), *link[4:]),
    ):
        if link[:2] not in held:
            expected_plan.setdefault(link[:2], link[:4])
    assert expected_plan
    assert_same_rows(query(spark, folder), expected_plan.values())


def test_changes_between_fetches(spark, folder, pages, as_if_large):
    expected, previous_links_by_url = [], {}
    for page in brute_force.sort_by_fetch_order(pages):
        if not succeeded(page) or page["html"] is None:
            continue
        file_links = {
            link for link in extract_links(page) if link.endswith((".zip", ".csv"))
        }
        for link in file_links ^ previous_links_by_url.get(page["url"], file_links):
            change = "added" if link in file_links else "removed"
            expected.append(
                (page["fetch_id"], link, page["url"], page["fetched_at"], change)
            )
        previous_links_by_url[page["url"]] = file_links
    assert_same_rows(listings.listing_changes(spark, folder), expected)


def test_stale_downloads(spark, folder, pages, held):
    entries = []
    for page in get_latest_pages(filter(succeeded, pages)):
        folder_names = [
            name
            for name in ("demonstracoes_contabeis", "operadoras_ativas")
            if f"/{name}/" in page["url"]
        ]
        for link, trailing_text in (
            brute_force.extract_anchors(page) if folder_names else []
        ):
            if match := re.match(
                r" +(\d{4}-\d\d-\d\d \d\d:\d\d) +(\d+)(\s|\Z)", trailing_text
            ):
                with suppress(ValueError):
                    file_metadata = datetime.fromisoformat(match[1]), int(match[2])
                    entries.append(
                        ((folder_names[0], link.rsplit("/", 1)[-1]), file_metadata)
                    )
    expected = []
    for key, (listed_at, size) in dict(sorted(entries)).items():
        if key in held and (
            listed_at > held[key]["saved_at"] or size != held[key]["size_bytes"]
        ):
            reason = "outdated" if listed_at > held[key]["saved_at"] else "wrong_size"
            expected.append((*key, reason, held[key]["size_bytes"], size, listed_at))
    assert expected
    assert_same_rows(listings.stale_downloads(spark, folder), expected)


def test_crawl_depths(spark, folder, pages):
    links_by_url = {page["url"]: [] for page in pages}
    links_by_url |= {
        page["url"]: extract_links(page)
        for page in get_latest_pages(filter(succeeded, pages))
    }
    queue = [url for url in links_by_url if re.fullmatch(r"https://[^/]+/", url)]
    depths = dict.fromkeys(queue, 0)
    for url in queue:
        for target in (link.partition("#")[0] for link in links_by_url[url]):
            if target in links_by_url and target not in depths:
                depths[target] = depths[url] + 1
                queue.append(target)
    expected = [(url, depths.get(url)) for url in links_by_url]
    assert_same_rows(listings.listing_crawl_depth(spark, folder), expected)
