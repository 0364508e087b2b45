"""URL resolution according to RFC 3986."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from balancete.functions.columns import bind

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
_URL_PARTS = rf"(?s)({_SCHEME}(?://[^/?#]*+)?+|\A)([^?#]*+)(.*+)"
_DOT_SEGMENT = r"\A[^?#]*/\.\.?(?:[/?#]|\z)"


def resolve_link(page_url: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL, preserving case, percent escapes, query and fragment."""
    scheme = regexp_extract(page_url, _SCHEME, 0)
    origin = regexp_extract(page_url, _URL_PARTS, 1)
    document_url = without_fragment(page_url)
    resource_url = substring_index(document_url, "?", 1)
    folder_url = when(resource_url.endswith("/"), resource_url).otherwise(
        regexp_replace(resource_url, rf"(?s)({_SCHEME}//[^/]*+(?:.*(?=/))?).*", "$1/")
    )
    merged_url = (
        when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), concat(scheme, href))
        .when(href.startswith("/"), concat(origin, href))
        .otherwise(concat(folder_url, href))
    )
    return (
        when(href.rlike(f"{_SCHEME}(?!/)"), href)
        .when((href == "") | href.startswith("#"), concat(document_url, href))
        .when(href.startswith("?"), concat(resource_url, href))
        .otherwise(bind(merged_url, _remove_dot_segments))
    )


def without_fragment(url: Column) -> Column:
    return substring_index(url, "#", 1)


def file_name(url: Column) -> Column:
    """Return the text after the last slash, without decoding percent escapes."""
    return substring_index(url, "/", -1)


def is_root_url(url: Column) -> Column:
    """Check whether the URL consists of only a scheme, a host and a trailing slash."""
    return url.rlike(rf"{_SCHEME}//[^/?#]++/\z")


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a folder, so add a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), _apply_path_segment
    )
    normalized_url = concat(origin, array_join(resolved_segments, "/"), suffix)
    return when(url.contains("/.") & url.rlike(_DOT_SEGMENT), normalized_url).otherwise(
        url
    )


def _apply_path_segment(kept: Column, segment: Column) -> Column:
    # The first segment is the empty string before the leading slash; ".." must not remove it.
    parent = F.slice(kept, 1, greatest(size(kept) - 1, lit(1)))
    return (
        when(segment == "..", parent)
        .when(segment == ".", kept)
        .otherwise(array_append(kept, segment))
    )
