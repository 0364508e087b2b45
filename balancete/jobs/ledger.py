"""Load archives into the raw (all-string) ledger and derive the typed ledger from it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from balancete.functions.values import DATE_FORMATS
from balancete.jobs.rejects import accepted_records
from balancete.operators.lookup import LookupTable
from balancete.plans.ledger import (
    validate_rows,
    get_quarantined_rows,
    parse_leniently,
    split_recovered,
    get_typed_rows,
)
from balancete.plans.quality import diff_by_source_file
from balancete.schema import LEDGER_COLUMNS, build_string_schema
from balancete.scratch import stage, temporary_stages
from balancete.sources.delimited import DELIMITER, DelimitedFiles
from balancete.sources.folders import list_files
from balancete.sources.tables import QuarantineHandler, Table, overwrite_table

QUARANTINE = "quarantine"
REPLACEMENTS = "replacements"

_LOADED_FILES = "loaded_files"
_UNRECOVERED = "unrecovered"
_SCHEMA = f"""
    source_file string, member string, row_no bigint, {build_string_schema(LEDGER_COLUMNS)},
    loaded_at timestamp_ntz
"""


@temporary_stages()
def load_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    delimiter: str = DELIMITER,
    instalments: int = 1,
) -> DataFrame:
    """Load a folder of ZIP archives into the ledger at ``table``; see ``load_archives``."""
    return load_archives(
        list_files(spark, folder), Table(spark, table), delimiter, instalments
    )


def load_archives(
    files: DataFrame, ledger: Table, delimiter: str = DELIMITER, instalments: int = 1
) -> DataFrame:
    """Append archives whose names are not yet in the ledger and return the stored ledger.

    New header names are added as columns. Rejected input is written to the error log.
    """
    for _ in load_in_batches(files, ledger, delimiter, instalments):
        pass
    return ledger.read()


def load_in_batches(
    files: DataFrame, ledger: Table, delimiter: str = DELIMITER, instalments: int = 1
) -> Iterator[int]:
    """Load new archives in ``instalments`` batches, yielding the ledger version after each.

    Each batch commits atomically, so an interrupted load loses only the batch in progress.
    """
    if create_ledger(ledger).has_files:
        files = files.join(get_loaded_files(ledger), "path", "left_anti")
    for batch_id in range(instalments):
        batch_files = files.where(pmod(xxhash64("path"), lit(instalments)) == batch_id)
        with temporary_stages():
            ledger.append(_read_archive_rows(batch_files, ledger, delimiter))
        yield ledger.version


def create_ledger(ledger: Table) -> Table:
    """Create the raw ledger table if it does not exist."""
    return ledger.create(StructType.fromDDL(_SCHEMA))


def get_loaded_files(ledger: Table) -> DataFrame:
    """Return the ``path`` and latest ``loaded_at`` of every archive with rows in the ledger.

    Reads a small index table so that daily loads avoid a full ledger scan. The index is derived
    from the stored rows, which keeps the two consistent.
    """

    def get_latest_load_times(df: DataFrame) -> DataFrame:
        return df.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))

    index = ledger.companion(_LOADED_FILES)
    index.catch_up(ledger, get_latest_load_times)
    return get_latest_load_times(index.read()).withColumnRenamed("source_file", "path")


@temporary_stages()
def replace_republished(
    files: DataFrame, ledger: Table, delimiter: str = DELIMITER
) -> DataFrame:
    """Atomically replace the rows of archives that were modified after they were loaded.

    If an archive yields no rows, its existing rows are kept. Per-archive diffs are recorded in the
    ``replacements`` companion table by ``ledger_version``. Returns the latest diffs.
    """
    loaded_files = files.join(get_loaded_files(ledger), "path")
    modified_files = loaded_files.where(col("modified_at") > col("loaded_at")).select(
        *files.columns
    )
    new_rows = _read_archive_rows(modified_files, ledger, delimiter)
    archives = LookupTable(new_rows.select("source_file").distinct(), "source_file")
    report = ledger.companion(REPLACEMENTS)
    version_col = col("ledger_version")
    next_version = ledger.version + 1

    def compute_diff(stored: DataFrame) -> DataFrame:
        counts = diff_by_source_file(archives.attach(stored, "left_semi"), new_rows)
        return counts.withColumn("ledger_version", lit(next_version))

    def record_diff_and_replace(stored: DataFrame) -> DataFrame:
        # Discard report rows left by a run that was interrupted before its ledger commit.
        history = report.read().where(version_col <= ledger.marks.get(REPLACEMENTS, 0))
        report.replace(history.unionByName(compute_diff(stored)))
        return _replace_archive_rows(archives, new_rows, stored)

    report.add_columns(compute_diff(new_rows).schema)
    if not archives.table.isEmpty():
        ledger.rewrite(archives, record_diff_and_replace, {REPLACEMENTS: next_version})
    return (
        report.read()
        .where(version_col == ledger.marks.get(REPLACEMENTS, 0))
        .drop("ledger_version")
    )


def _read_archive_rows(files: DataFrame, ledger: Table, delimiter: str) -> DataFrame:
    """Extract archives, log rejects and return the accepted rows in the raw ledger schema."""
    content = DelimitedFiles.zipped(files, delimiter).staged()
    records = accepted_records(content, LEDGER_COLUMNS, ledger)
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    # Guard against clock skew: a future modification time would trigger a reload on every run.
    loaded_at = greatest(now, col("origin.modified_at"))
    return records.withColumn("loaded_at", loaded_at).drop("origin")


def build_typed(ledger: Table, typed: Table) -> DataFrame:
    """Incrementally update the typed ledger and its quarantine; return the stored typed ledger.

    Only rows loaded or replaced since the last run are parsed, in a single pass for both tables.
    """
    quarantine = reconcile_quarantine(create_typed_ledger(ledger.read(), typed))
    # An interrupted run may have left the quarantine one commit ahead of the typed ledger.
    for version in (quarantine.marks.get(ledger.path, 0), ledger.version):
        _update_typed_incrementally(
            Table(ledger.spark, ledger.path, version), typed, quarantine
        )
    return typed.read()


@temporary_stages()
def _update_typed_incrementally(ledger: Table, typed: Table, quarantine: Table) -> None:
    processed_version = typed.marks.get(ledger.path, 0)
    marks = {ledger.path: ledger.version}
    if not (changes := ledger.changes_since(processed_version)):
        return
    rows, archives = changes.rows, None
    if processed_version and changes.are_all:
        changed_files = (
            ledger.rows_touched_since(processed_version)
            .select("source_file")
            .distinct()
        )
        archives = LookupTable(changed_files, "source_file")
        rows = archives.attach(rows, "left_semi")

    def write_changes(
        table: Table, new: DataFrame, on_invalid: QuarantineHandler | None = None
    ) -> None:
        if archives:
            table.rewrite(
                archives,
                partial(_replace_archive_rows, archives, new),
                marks,
                on_invalid,
            )
        else:
            (table.replace if changes.are_all else table.append)(new, marks, on_invalid)

    def write_quarantine(invalid_rows: DataFrame) -> None:
        if quarantine.marks.get(ledger.path) != ledger.version:
            write_changes(quarantine, get_quarantined_rows(invalid_rows))

    write_changes(typed, validate_rows(rows), write_quarantine)


def _replace_archive_rows(
    archives: LookupTable, new: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return ``stored`` with the rows from ``archives`` replaced by ``new``."""
    return archives.attach(stored, "left_anti").unionByName(
        new, allowMissingColumns=True
    )


def recover_quarantined_rows(
    typed: Table, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Move quarantined rows that pass lenient parsing into the typed ledger.

    Recovered rows keep their ``reason``, which is null elsewhere. Returns the stored typed ledger.
    """
    quarantine = reconcile_quarantine(typed)
    if quarantine.marks != typed.marks:
        raise ValueError(f"the last run into {typed.path} was stopped; finish it first")
    recovered, remaining = split_recovered(quarantine.read(), date_formats)
    unrecovered = typed.companion(_UNRECOVERED)
    unrecovered.replace(remaining)
    typed.append(recovered, {_UNRECOVERED: unrecovered.version})
    reconcile_quarantine(typed)
    return typed.read()


def reconcile_quarantine(typed: Table) -> Table:
    """Return the quarantine table after removing rows already recovered into the typed ledger."""
    quarantine = typed.companion(QUARANTINE)
    version = typed.marks.get(_UNRECOVERED)
    if quarantine.marks.get(_UNRECOVERED) != version:
        remaining = Table(typed.spark, f"{typed.path}/{_UNRECOVERED}", version)
        quarantine.replace(remaining.read(), {_UNRECOVERED: version})
    return quarantine


def create_typed_ledger(ledger: DataFrame, typed: Table) -> Table:
    """Create the typed ledger table, partitioned by quarter, if it does not exist."""
    return typed.create(get_typed_rows(ledger).schema, partition_by=["quarter_start"])


@temporary_stages()
def replay(quarantine: DataFrame, recovered: Table, remaining: Table) -> DataFrame:
    """Reparse quarantined rows leniently, split them into two tables and return their union."""
    parsed = stage(parse_leniently(quarantine))
    recovered_rows = overwrite_table(parsed.where(col("recovered")), recovered)
    return recovered_rows.unionByName(
        overwrite_table(parsed.where(~col("recovered")), remaining)
    )
