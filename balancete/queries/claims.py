"""Queries for claims per insurer, over time and across the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.plans import claims, trends
from balancete.queries.defaults import FIRST_YEAR, LAST_YEAR
from balancete.sources.dataset import Dataset
from balancete.sources.tables import overwrite_table


def claims_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Write medical and hospital claims per insurer and quarter, with insurer names."""
    dataset = Dataset(spark, folder)
    return overwrite_table(
        claims.get_quarterly_claims_with_names(dataset.ledger, dataset.registry),
        dataset.target("claims"),
    )


def claims_with_name_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join quarterly claims to the insurer's name and state as of quarter end."""
    dataset = Dataset(spark, folder)
    return claims.join_claims_to_registry_as_of(dataset.ledger, dataset.updates)


def claims_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all insurers by yearly claims, with cumulative market share and prior-year rank."""
    return claims.rank_insurers_by_year(Dataset(spark, folder).ledger)


def claims_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare quarterly claims with the previous quarter, year-ago quarter and trailing year."""
    return claims.compute_quarterly_growth(Dataset(spark, folder).ledger)


def claims_development(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each quarter's cumulative reported claims by months since quarter end."""
    return claims.compute_claims_development(Dataset(spark, folder).ledger)


def loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each insurer's yearly ratio of claims to premium income."""
    return claims.loss_ratios(Dataset(spark, folder).ledger)


def claims_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate claims by year, state and insurer type, with all subtotals."""
    dataset = Dataset(spark, folder)
    return claims.build_market_cube(dataset.ledger, dataset.registry)


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market concentration per state and year from insurers' shares of claims."""
    dataset = Dataset(spark, folder)
    return claims.compute_state_concentration(dataset.ledger, dataset.registry)


def audit_sample(spark: SparkSession, folder: str, year: int = LAST_YEAR) -> DataFrame:
    """Draw a deterministic sample of claims accounts, with probability proportional to amount."""
    return claims.sample_monetary_units(Dataset(spark, folder).ledger, year)


def claims_trend(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Fit a linear trend to each insurer's quarterly claims."""
    return trends.fit_trend_lines(Dataset(spark, folder).ledger, first_year, last_year)


def claims_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find quarters whose claims are outliers relative to the insurer's median."""
    return trends.find_outlier_quarters(Dataset(spark, folder).ledger)
