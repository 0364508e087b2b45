"""End-to-end pipelines from downloaded files to published reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, trim

from balancete.functions.values import DATE_FORMATS
from balancete.jobs import ledger as ledger_jobs
from balancete.jobs import registry as registry_jobs
from balancete.jobs.downloads import write_plan
from balancete.operators.ranking import first_per_group
from balancete.plans.listings import RemoteFolders
from balancete.plans.registry import FILE_ORDER
from balancete.plans.reports import build_all_reports, with_previous_ranking
from balancete.scratch import stage, temporary_stages
from balancete.session import run_concurrently
from balancete.sources.delimited import DELIMITER
from balancete.sources.folders import list_files
from balancete.sources.tables import Table, overwrite_table

_AS_OF = "as_of"


@dataclass(frozen=True)
class Downloads:
    """Inputs from the source sites: archives, registry files, listing pages and the manifest."""

    archives: DataFrame
    registry_files: DataFrame
    pages: DataFrame
    held: DataFrame
    remote: RemoteFolders = RemoteFolders()
    delimiter: str = DELIMITER


@temporary_stages()
def publish_from_folders(
    spark: SparkSession,
    archive_folder: str,
    registry_folder: str,
    output: str,
    as_of: date | None = None,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Run ``publish_from_files`` on the two download folders."""
    archives = list_files(spark, archive_folder)
    registry_files = list_files(spark, registry_folder)
    return publish_from_files(archives, registry_files, output, as_of, delimiter)


def publish_from_files(
    archives: DataFrame,
    registry_files: DataFrame,
    output: str,
    as_of: date | None = None,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Load new files, publish the three top-ten reports and return the stored reports.

    The ``output`` folder contains the ``ledger``, ``registry``, ``typed_ledger`` and ``reports``
    tables. Each step resumes from persisted state, so a restart skips completed work.
    """
    spark = archives.sparkSession
    ledger, registry, typed, reports = (
        Table(spark, f"{output}/{name}")
        for name in ("ledger", "registry", "typed_ledger", "reports")
    )

    def load_ledger() -> DataFrame:
        ledger_jobs.load_archives(archives, ledger, delimiter)
        return ledger_jobs.build_typed(ledger, typed)

    def load_registry() -> DataFrame:
        records = registry_jobs.load_files(registry_files, registry, delimiter)
        # Keep the last record per insurer so that duplicate join keys do not inflate totals.
        trimmed = records.withColumn("registro_ans", trim("registro_ans"))
        return first_per_group(
            trimmed, ["registro_ans"], [desc(name) for name in FILE_ORDER]
        )

    typed_rows, registry_rows = run_concurrently(spark, load_ledger, load_registry)
    return overwrite_table(build_all_reports(typed_rows, registry_rows, as_of), reports)


@temporary_stages()
def update_and_republish(
    downloads: Downloads,
    ledger: Table,
    registry: Table,
    output: str,
    as_of: date | None = None,
) -> DataFrame:
    """Run the recurring update of an existing ledger and registry; return the stored reports.

    Plans the next downloads, ingests new and republished files, and publishes the reports with
    each insurer's previous rank. If the reports are unchanged, their rank changes are preserved.
    The ``output`` folder contains the ``download_plan``, ``typed_ledger`` and ``reports`` tables.
    """
    spark = ledger.spark
    report_date = as_of or date.today()
    plan, typed, reports = (
        Table(spark, f"{output}/{name}")
        for name in ("download_plan", "typed_ledger", "reports")
    )
    # Write the baseline before any updates so that a restart compares against the same ranks.
    if reports.marks.get(_AS_OF) != report_date.toordinal():
        baseline = stage(build_all_reports(ledger.read(), registry.read(), report_date))
        reports.replace(
            with_previous_ranking(baseline, baseline), {_AS_OF: report_date.toordinal()}
        )

    def update_ledger() -> DataFrame:
        ledger_jobs.replace_republished(downloads.archives, ledger, downloads.delimiter)
        ledger_jobs.load_archives(downloads.archives, ledger, downloads.delimiter)
        return ledger_jobs.build_typed(ledger, typed)

    typed_rows, registry_rows, _ = run_concurrently(
        spark,
        update_ledger,
        lambda: registry_jobs.refresh(
            downloads.registry_files, registry, downloads.delimiter
        ),
        lambda: write_plan(
            downloads.pages, downloads.held, plan, report_date.year, downloads.remote
        ),
    )
    current = stage(build_all_reports(typed_rows, registry_rows, report_date))
    previous = reports.read().select(current.columns)
    if not current.exceptAll(previous).union(previous.exceptAll(current)).isEmpty():
        reports.replace(with_previous_ranking(current, previous))
    return reports.read()


def restate(
    typed: Table,
    registry: DataFrame,
    reports: Table,
    as_of: date | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Recover quarantined rows, republish the reports and return the typed ledger."""
    typed_rows = ledger_jobs.recover_quarantined_rows(typed, date_formats)
    reports.replace(build_all_reports(typed_rows, registry, as_of))
    return typed_rows
