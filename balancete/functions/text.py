"""Text matching and normalization for names and descriptions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
    translate,
    upper,
    when,
)

from balancete.functions.columns import all_of


def contains_all(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains every phrase as an exact substring, in any order."""
    return all_of(text.contains(phrase) for phrase in phrases)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase letters to their A-Z base letters using NFD decomposition."""
    decomposed = (
        (c, unicodedata.normalize("NFD", c)[0]) for c in map(chr, range(0x80, 0x2200))
    )
    return {accented: base for accented, base in decomposed if "A" <= base <= "Z"}


def fold(text: Column) -> Column:
    """Normalize text to uppercase alphanumerics, removing accents, whitespace and punctuation."""
    accent_map = _build_accent_map()
    unaccented = translate(
        upper(text), "".join(accent_map), "".join(accent_map.values())
    )
    return regexp_replace(unaccented, "[^A-Z0-9]+", "")


def words(text: Column) -> Column:
    """Tokenize text into sequences of consecutive Unicode letters."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def like_to_regex(term: Column) -> Column:
    """Build a regular expression equivalent to ``LIKE '%term%'``.

    ``%`` matches any sequence of characters, ``_`` matches one, and a backslash escapes the next.
    Spark's built-in ``LIKE`` fails on a backslash before an ordinary character, and takes
    exponential time on terms with many ``%``. Here each segment between two ``%`` is an atomic
    group that keeps its first match, preventing catastrophic backtracking on malicious input.
    """
    quoted_pattern = regexp_replace(
        concat(term, lit("%")), r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E"
    )
    wildcard_pattern = regexp_replace(quoted_pattern, r"_(?!\\E)", ".")
    grouped_pattern = regexp_replace(wildcard_pattern, r"%(?!\\E)", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>.*?"), grouped_pattern, lit(r"\z)"))


def matches_like(text: Column, term: Column, regex: Column | None = None) -> Column:
    """Check whether the text matches ``LIKE '%term%'``.

    When matching one term against many rows, pass its precomputed ``like_to_regex`` result as
    ``regex`` to avoid rebuilding it per row.
    """
    regex = like_to_regex(term) if regex is None else regex
    is_pattern = term.contains("%") | term.contains("_") | term.contains("\\")
    return when(is_pattern, rlike(text, regex)).otherwise(text.contains(term))


def extract_literal_segments(term: Column) -> Column:
    """Extract the literal segments between a term's wildcards, which every match must contain."""
    escaped = regexp_extract_all(concat(term, lit("%")), lit(r"(?s)(?:\\.|[^%_])++"), 0)
    return transform(
        escaped, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )
