"""Top-ten claims and expense reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.functions.values import DATE_FORMATS
from balancete.jobs import reports as report_jobs
from balancete.jobs.ledger import build_typed
from balancete.plans import claims, reports
from balancete.plans.ledger import compute_recovery_impact
from balancete.plans.listings import RemoteFolders
from balancete.queries.defaults import AS_OF
from balancete.schema import LEDGER_FOLDER, REGISTRY_FOLDER
from balancete.scratch import new_scratch_path
from balancete.sources.dataset import Dataset


def top_claims_rolling(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten by medical and hospital claims since three months before ``as_of``."""
    dataset = Dataset(spark, folder)
    return reports.run_report(
        reports.ROLLING_CLAIMS, dataset.ledger, dataset.registry, as_of
    ).rows


def top_claims_quarter(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten insurers by medical and hospital claims in the previous quarter."""
    dataset = Dataset(spark, folder)
    return reports.run_report(
        reports.QUARTERLY_CLAIMS, dataset.ledger, dataset.registry, as_of
    ).rows


def top_expenses_year(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten insurers by balance change across all accounts in the previous year."""
    dataset = Dataset(spark, folder)
    return reports.run_report(
        reports.YEARLY_EXPENSES, dataset.ledger, dataset.registry, as_of
    ).rows


def top_claims_every_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarterly claims report for every quarter in the ledger."""
    dataset = Dataset(spark, folder)
    return reports.top_claims_per_quarter(dataset.ledger, dataset.registry)


def top_claims_latest_published(
    spark: SparkSession, folder: str, as_of: date = date(2025, 9, 15)
) -> DataFrame:
    """Build the previous quarter's claims report, falling back to the latest published quarter."""
    dataset = Dataset(spark, folder)
    return reports.top_claims_of_latest_quarter(dataset.ledger, dataset.registry, as_of)


def top_claims_rolling_history(
    spark: SparkSession,
    folder: str,
    first: date = date(2022, 1, 15),
    last: date = date(2025, 6, 15),
) -> DataFrame:
    """Return the top ten insurers by claims over a three-month window that slides monthly."""
    return claims.rank_rolling_claims(Dataset(spark, folder).ledger, first, last)


def top_claims_corrected(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the previous quarter's top ten insurers by claims, without double counting."""
    dataset = Dataset(spark, folder)
    return claims.rank_corrected_claims(dataset.ledger, dataset.registry, as_of)


def files_to_reports(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the raw archives and registry files, then publish the three top-ten reports."""
    dataset = Dataset(spark, folder)
    return report_jobs.publish_from_files(
        dataset.archives,
        dataset.registry_files,
        new_scratch_path(spark, "reports"),
        as_of,
    )


def update_and_republish(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    ledger_listing: str = LEDGER_FOLDER,
    registry_listing: str = REGISTRY_FOLDER,
) -> DataFrame:
    """Ingest new and republished files into the stored tables and return the report changes."""
    dataset = Dataset(spark, folder)
    remote_folders = RemoteFolders(ledger_listing, registry_listing)
    return report_jobs.update_and_republish(
        report_jobs.Downloads(
            dataset.archives,
            dataset.registry_files,
            dataset.pages,
            dataset.held_files,
            remote_folders,
        ),
        dataset.working_copy("ledger_lines"),
        dataset.working_copy("insurer_registry"),
        new_scratch_path(spark, "reports"),
        as_of,
    )


def restate_with_recovered_rows(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    date_formats: str = ",".join(DATE_FORMATS),
) -> DataFrame:
    """Restate reports, allowing other date formats and thousands separators; return the impact."""
    dataset = Dataset(spark, folder)
    typed_table = dataset.target("typed_ledger")
    reports_table = dataset.target("reports")
    build_typed(dataset.working_copy("ledger_lines"), typed_table)
    restated = report_jobs.restate(
        typed_table, dataset.registry, reports_table, as_of, date_formats.split(",")
    )
    return compute_recovery_impact(restated)
