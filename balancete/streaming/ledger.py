"""Streaming jobs for archives and raw ledger rows. For ``trigger_interval``, see ``sink.start``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balancete.jobs import ledger as ledger_jobs
from balancete.jobs.merging import merge_rows
from balancete.operators.ranking import first_per_group
from balancete.plans import balances, reports
from balancete.plans.claims import quarterly_claims
from balancete.plans.ledger import validate_rows, get_quarantined_rows
from balancete.scratch import stage
from balancete.sources.delimited import DELIMITER
from balancete.sources.tables import Table
from balancete.streaming.sink import MicroBatch, start


def load_archives(
    files_df: DataFrame,
    ledger: Table,
    delimiter: str = DELIMITER,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load archives as they arrive, for example from ``folders.stream_files``.

    Like the batch load, this skips file names already in the ledger, so the two can be alternated.
    """
    ledger_jobs.create_ledger(ledger)

    def load_batch(batch: MicroBatch) -> None:
        if not (batch_df := stage(batch.rows)).isEmpty():
            ledger_jobs.load_archives(batch_df, ledger, delimiter)

    return start(files_df, ledger, load_batch, trigger_interval)


def stream_typed_ledger(
    raw_df: DataFrame, target: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid rows to the typed ledger and invalid rows to its quarantine table."""
    ledger_jobs.create_typed_ledger(raw_df, target)
    quarantine = ledger_jobs.reconcile_quarantine(target)
    quarantine.create(get_quarantined_rows(validate_rows(raw_df)).schema)

    def validate_and_append(batch: MicroBatch) -> None:
        def quarantine_rows(invalid_df: DataFrame) -> None:
            batch.append_once(get_quarantined_rows(invalid_df), quarantine)

        batch.append_once(validate_rows(batch.rows), target, quarantine_rows)

    return start(raw_df, target, validate_and_append, trigger_interval)


def aggregate_claims(
    raw_df: DataFrame, target: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain claim totals per insurer and quarter, upserting only those that changed."""
    totals_df = quarterly_claims(raw_df)
    target.create(totals_df.schema, partition_by=["quarter_start"])

    def upsert_batch(batch: MicroBatch) -> None:
        merge_rows(batch.rows, target, balances.STATEMENT_KEY)

    return start(totals_df, target, upsert_batch, trigger_interval)


def publish_report(
    report: reports.Report,
    raw_df: DataFrame,
    registry_df: DataFrame,
    target: Table,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Republish a top-ten report after each micro-batch.

    The running totals are scoped to one period, so a new period requires a new table.
    """
    period = report.period(as_of)
    report_marker = {report.name: period.start.toordinal()}
    if target.marks not in ({}, report_marker):
        raise ValueError(f"{target.path} holds the totals of another report or period")
    totals_df = reports.aggregate_ledger_totals(report, raw_df, period)
    empty_totals_df = raw_df.sparkSession.createDataFrame([], totals_df.schema)
    target.create(reports.rank_totals(report, empty_totals_df, registry_df).schema)

    def refresh_report(batch: MicroBatch) -> None:
        # Stage first: Spark commits state only if every partition is read, and a limit may skip some.
        target.replace(
            reports.rank_totals(report, stage(batch.rows), registry_df), report_marker
        )

    return start(
        totals_df, target, refresh_report, trigger_interval, output_mode="complete"
    )


def upsert_balances(
    raw_df: DataFrame, target: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each account, ignoring stale records that arrive late.

    This state is as large as the ledger, so it is kept in the table rather than a state store.
    """
    versions_df = balances.get_account_versions(raw_df)
    target.create(versions_df.schema, partition_by=["quarter_start"])

    def upsert_batch(batch: MicroBatch) -> None:
        latest_df = first_per_group(
            batch.rows, balances.ACCOUNT_KEY, balances.latest_first_order()
        )
        merge_rows(latest_df, target, balances.ACCOUNT_KEY, balances.RECENCY_COLUMNS)

    return start(versions_df, target, upsert_batch, trigger_interval)
