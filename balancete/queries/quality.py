"""Data quality and completeness checks for the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.jobs.ledger import replay
from balancete.plans import accounts, deliveries, filing, quality
from balancete.plans.ledger import validate_rows, get_quarantined_rows
from balancete.queries.defaults import LAST_QUARTER
from balancete.sources.dataset import Dataset


def ledger_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues that would distort the reports, per loaded archive."""
    return quality.file_profile(Dataset(spark, folder).ledger)


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess quarantined rows, allowing day-first dates and thousands separators."""
    dataset = Dataset(spark, folder)
    recovered_table = dataset.target("recovered")
    remaining_table = dataset.target("remaining")
    return replay(
        get_quarantined_rows(validate_rows(dataset.ledger)),
        recovered_table,
        remaining_table,
    ).select(
        "source_file",
        "reg_ans",
        "cd_conta_contabil",
        "data",
        "vl_saldo_inicial",
        "vl_saldo_final",
        "parsed_date",
        "opening",
        "closing",
        "recovered",
    )


def duplicate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ledger rows."""
    return quality.duplicate_rows(Dataset(spark, folder).ledger)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report ledger-to-registry join coverage and fan-out per registration number."""
    dataset = Dataset(spark, folder)
    return quality.compute_registry_coverage(dataset.ledger, dataset.registry)


def missed_claims_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims accounts missed by the reports' exact-phrase filter."""
    return quality.missed_claims(Dataset(spark, folder).ledger)


def filing_gaps(
    spark: SparkSession, folder: str, last_quarter: date = LAST_QUARTER
) -> DataFrame:
    """Find ranges of consecutive quarters with no statement, per insurer."""
    return filing.find_filing_gaps(Dataset(spark, folder).ledger, last_quarter)


def filing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the delay between each quarter's end and the loading of its statements."""
    return filing.compute_filing_delays(Dataset(spark, folder).ledger)


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each known archive as loaded, waiting in the download folder, or lost."""
    dataset = Dataset(spark, folder)
    return deliveries.reconcile_archives(
        dataset.held_files, dataset.archives, dataset.ledger
    )


def balance_sheet_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find statements where assets differ from liabilities plus equity, or a side is missing."""
    return accounts.find_unbalanced_statements(Dataset(spark, folder).ledger)


def expense_sign_conventions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each insurer's expense sign convention; the claims reports assume negative."""
    return accounts.count_expense_signs(Dataset(spark, folder).ledger)
