"""Insurer name search and search request log analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.plans import search
from balancete.queries.defaults import LAST_YEAR, SEARCH_TERM
from balancete.sources.dataset import Dataset


def search_registry(
    spark: SparkSession, folder: str, term: str | None = SEARCH_TERM
) -> DataFrame:
    """Return insurers whose legal or trade name contains ``term``, or all if it is None or empty."""
    return search.find_insurers(Dataset(spark, folder).registry, term)


def search_with_claims(
    spark: SparkSession,
    folder: str,
    term: str | None = SEARCH_TERM,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Search insurers by name and include their total claims for ``year``."""
    dataset = Dataset(spark, folder)
    return search.find_insurers_with_claims(
        dataset.registry, dataset.ledger, term, year
    )


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count and first match for each logged search request."""
    dataset = Dataset(spark, folder)
    return search.count_request_matches(dataset.requests, dataset.registry)


def search_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a spelling correction for each mistyped term that matches no insurer."""
    dataset = Dataset(spark, folder)
    return search.suggest_corrections(dataset.requests, dataset.registry)


def approx_top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the terms that each account for at least 1% of all searches."""
    return search.find_frequent_terms(Dataset(spark, folder).requests)
