"""Queries for ledger rows, balances and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.jobs.ledger import build_typed
from balancete.plans import accounts, balances, ledger, sketches
from balancete.sources.dataset import Dataset
from balancete.sources.tables import overwrite_table


def build_typed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ledger once into a table partitioned by quarter, and quarantine malformed rows."""
    dataset = Dataset(spark, folder)
    return build_typed(
        dataset.working_copy("ledger_lines"), dataset.target("typed_ledger")
    )


def label_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each ledger row with its insurer's labels, its period and its balance change."""
    dataset = Dataset(spark, folder)
    return ledger.enrich_ledger(dataset.ledger, dataset.registry)


def expenses_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the balance change across all accounts per insurer and year, pivoted by quarter."""
    return ledger.pivot_expenses_by_quarter(Dataset(spark, folder).ledger)


def latest_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest balance for each insurer, quarter and account."""
    dataset = Dataset(spark, folder)
    return overwrite_table(
        balances.current_balances(dataset.ledger), dataset.target("balances")
    )


def restated_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Find closing balances that were restated by a later load."""
    return balances.restatements(Dataset(spark, folder).ledger)


def balance_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return balances.continuity_breaks(Dataset(spark, folder).ledger)


def account_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find summary accounts whose closing balance differs from the sum of their sub-accounts."""
    return accounts.find_rollup_mismatches(Dataset(spark, folder).ledger)


def account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up market-wide quarterly totals to the top four levels of the chart of accounts."""
    return accounts.market_rollup(Dataset(spark, folder).ledger)


def account_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the chart of accounts, with a canonical description and a parent for each code."""
    return accounts.build_chart_of_accounts(Dataset(spark, folder).ledger)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct insurer and account counts per quarter, per year and overall."""
    return sketches.estimate_distinct_counts(Dataset(spark, folder).ledger)


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the balance change per quarter and account class."""
    return sketches.estimate_change_quantiles(Dataset(spark, folder).ledger)
