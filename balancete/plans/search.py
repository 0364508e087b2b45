"""Registry search by name.

A term matches any substring of the legal or trade name. Matching is case-insensitive but
accent-sensitive. ``%`` matches any sequence of characters and ``_`` a single character, unless
escaped with a backslash. Terms are always treated as data: quotes and SQL are not interpreted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hour,
    lit,
    lower,
    timestamp_add,
    trim,
)

from balancete.functions.columns import any_of
from balancete.functions.periods import calendar_year
from balancete.functions.text import matches_like, words
from balancete.functions.values import sum_amounts
from balancete.operators.edit_distance import fuzzy_join
from balancete.operators.lookup import LookupTable
from balancete.operators.pattern_join import count_matches
from balancete.operators.ranking import first_per_group
from balancete.plans.claims import quarterly_claims
from balancete.schema import NAME_COLUMNS
from balancete.scratch import stage


def find_insurers(registry: DataFrame, term: str | None = None) -> DataFrame:
    """Return the registry rows that match the term, or all rows if it is ``None`` or empty."""
    if not term:
        return registry
    lowercase_term = lower(lit(term))
    return registry.where(
        any_of(matches_like(name, lowercase_term) for name in _lowercase_names())
    )


def find_insurers_with_claims(
    registry: DataFrame, ledger: DataFrame, term: str | None, year: int
) -> DataFrame:
    """Return the matching registry rows with each insurer's total claims for the year."""
    claims = (
        quarterly_claims(ledger, calendar_year(year))
        .groupBy("insurer")
        .agg(
            sum_amounts("claims").alias("claims"),
            count("*").cast("int").alias("n_quarters"),
        )
    )
    matches = find_insurers(registry, term).select(
        trim("registro_ans").alias("insurer"), "id", "registro_ans", *NAME_COLUMNS
    )
    return (
        LookupTable(claims, "insurer")
        .attach(matches)
        .drop("insurer")
        .fillna({"n_quarters": 0})
    )


def count_request_matches(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the number of matching registry rows and the first matching id for each request.

    Terms are deduplicated so that each is searched only once.
    """
    term = lower(coalesce("filtro", lit(""))).alias("term")
    names = registry.select("id", *_lowercase_names()).toDF("id", *NAME_COLUMNS)
    match_counts = LookupTable(
        count_matches(requests.select(term).distinct(), names, NAME_COLUMNS), "term"
    )
    request_terms = requests.select("request_id", "filtro").distinct().select("*", term)
    return match_counts.attach(request_terms).drop("term").fillna({"n_matches": 0})


def suggest_corrections(
    requests: DataFrame, registry: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest word in any name, by edit distance, for each unmatched one-word term."""
    request_terms = requests.select(lower(trim("filtro")).alias("term"), "request_id")
    terms = stage(
        request_terms.where(col("term").rlike(r"\A\p{L}{4,}\z"))
        .groupBy("term")
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    row_words = array_distinct(words(concat_ws(" ", *_lowercase_names())))
    vocabulary = LookupTable(
        registry.select(explode(row_words).alias("word")).groupBy("word").count(),
        "word",
    )
    all_words = vocabulary.table.select("word")

    matched = count_matches(terms, all_words.toDF("id"), ["id"])
    unmatched = stage(terms.join(matched, "term", "left_anti"))
    fuzzy_matches = fuzzy_join(
        all_words.toDF("text"), unmatched.select("term").toDF("text"), max_edits
    )
    candidates = vocabulary.attach(fuzzy_matches.toDF("word", "term", "distance"))
    best_matches = first_per_group(
        candidates, ["term"], ["distance", desc("count"), "word"]
    )
    suggestions = best_matches.select(
        "term", col("word").alias("suggestion"), "distance"
    )
    return unmatched.join(suggestions, "term", "left")


def find_frequent_terms(
    requests: DataFrame, min_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the lowercased terms that make up at least ``min_share`` of requests with a term.

    Deduplicating requests already requires a shuffle, so exact counts cost no more than
    approximate ones.
    """
    counts = stage(
        requests.where(col("filtro") != "")
        .groupBy(lower("filtro").alias("term"))
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    return counts.where(
        col("n_requests") >= counts.agg(F.sum("n_requests")).scalar() * min_share
    )


def aggregate_hourly_traffic(distinct_requests: DataFrame) -> DataFrame:
    """Count total, unfiltered and wildcard requests per hour."""
    term = col("filtro")
    return distinct_requests.groupBy(_hour_start().alias("hour_start")).agg(
        count("*").alias("n_requests"),
        count_if(term.isNull() | (term == "")).alias("n_unfiltered"),
        count_if(term.contains("%") | term.contains("_")).alias("n_patterns"),
    )


def _hour_start() -> Column:
    """Truncate ``requested_at`` to the hour.

    Avoids ``date_trunc``, which would convert through the session time zone.
    """
    requested_at = col("requested_at")
    return timestamp_add(
        "HOUR", hour(requested_at), requested_at.cast("date").cast("timestamp_ntz")
    )


def _lowercase_names() -> list[Column]:
    return [lower(name) for name in NAME_COLUMNS]
