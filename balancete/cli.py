"""Command-line interface: ``python -m balancete COMMAND ...``.

An input table path may point to a table written by another command, or to any Parquet file or
folder with the same columns.
"""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.functions.values import DATE_FORMATS
from balancete.jobs import downloads, exports, ledger, registry
from balancete.jobs import reports as report_jobs
from balancete.plans import deliveries, reports, search
from balancete.plans.listings import RemoteFolders
from balancete.plans.registry import to_json_records
from balancete.queries.catalog import all_queries, parameters, parse_settings
from balancete.schema import LEDGER_FOLDER, REGISTRY_FOLDER
from balancete.scratch import temporary_stages
from balancete.session import get_session
from balancete.sources.delimited import DELIMITER
from balancete.sources.folders import list_files, stream_files
from balancete.sources.sql_store import SqlTable
from balancete.sources.tables import Table, overwrite_table, read_table
from balancete.streaming import ledger as ledger_streams

# Read the database password from the environment to keep it out of the process list.
PASSWORD_VARIABLE = "BALANCETE_JDBC_PASSWORD"

_REPORTS_BY_NAME = {report.name: report for report in reports.REPORTS}
_UPDATE_MODES = {
    "upsert": registry.upsert_by_id,
    "insert": registry.insert_absent,
    "append": registry.append_updates,
}
_LISTING_OPTIONS = ("--ledger-listing", "--registry-listing")
_MAX_DISPLAY_ROWS = 40

_ARGUMENTS = {
    "archives": {"help": "folder of ZIP archives"},
    "files": {"help": "folder of registry files"},
    "ledger": {"help": "ledger table"},
    "typed": {"help": "typed ledger table"},
    "registry": {"help": "registry table"},
    "updates": {"help": "table of staged registry rows"},
    "pages": {"help": "table of fetched listings"},
    "held": {"help": "table of the files downloaded so far"},
    "tables": {"help": "folder of NAME.parquet tables"},
    "output": {"help": "where to write"},
    "url": {"help": "JDBC address of the database"},
    "name": {"help": "name of the table in the database"},
    "term": {"nargs": "?", "help": "part of a name; %% and _ are wildcards"},
    "report": {"choices": _REPORTS_BY_NAME},
    "mode": {"choices": _UPDATE_MODES},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "report date, yyyy-mm-dd (default: today)",
    },
    "--year": {"type": int, "help": "latest year to download (default: this year)"},
    "--delimiter": {
        "default": DELIMITER,
        "help": "field separator (default: %(default)s)",
    },
    "--ledger-listing": {
        "default": LEDGER_FOLDER,
        "help": "the sites' folder of archives",
    },
    "--registry-listing": {
        "default": REGISTRY_FOLDER,
        "help": "the sites' registry folder",
    },
    "--date-formats": {
        "nargs": "+",
        "default": DATE_FORMATS,
        "help": "such as dd.MM.yyyy",
    },
    "--instalments": {
        "type": int,
        "default": 1,
        "help": "store the load in this many steps",
    },
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
    "--output": {"help": "store the result as a table here"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "--user": {"help": f"database user; the password is read from {PASSWORD_VARIABLE}"},
}

Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``_ARGUMENTS``."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@command("pages", "held", "output", "--year", *_LISTING_OPTIONS)
def plan_downloads(spark: SparkSession, args: Namespace) -> None:
    """Write the link and destination of each pending download."""
    pages_df = read_table(spark, args.pages)
    downloaded_df = read_table(spark, args.held)
    plan_df = downloads.write_plan(
        pages_df,
        downloaded_df,
        Table(spark, args.output),
        args.year,
        _get_remote_folders(args),
    )
    _print_row_count(plan_df, args.output)


@command("archives", "files", "output", "--as-of", "--delimiter")
def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Load both download folders and publish the three top-ten reports."""
    rankings_df = report_jobs.publish_from_folders(
        spark, args.archives, args.files, args.output, args.as_of, args.delimiter
    )
    _show_result(rankings_df.orderBy("report", "position"))


@command(
    "archives",
    "files",
    "pages",
    "held",
    "ledger",
    "registry",
    "output",
    "--as-of",
    "--delimiter",
    *_LISTING_OPTIONS,
)
def update(spark: SparkSession, args: Namespace) -> None:
    """Plan downloads, ingest new and republished files, and show changes in the rankings."""
    inputs = report_jobs.Downloads(
        list_files(spark, args.archives),
        list_files(spark, args.files),
        read_table(spark, args.pages),
        read_table(spark, args.held),
        _get_remote_folders(args),
        args.delimiter,
    )
    tables = Table(spark, args.ledger), Table(spark, args.registry)
    rankings_df = report_jobs.update_and_republish(
        inputs, *tables, args.output, args.as_of
    )
    _show_result(rankings_df.orderBy("report", "position"))


@command("archives", "ledger", "--delimiter", "--instalments")
def load_ledger(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new archives into the raw (all-string) ledger."""
    ledger_df = ledger.load_folder(
        spark, args.archives, args.ledger, args.delimiter, args.instalments
    )
    _print_row_count(ledger_df, args.ledger)


@command("archives", "ledger", "--delimiter", "--every")
def watch_archives(spark: SparkSession, args: Namespace) -> None:
    """Stream archives into the ledger as they land in the input folder."""
    files_df = stream_files(spark, args.archives)
    table = Table(spark, args.ledger)
    ledger_streams.load_archives(
        files_df, table, args.delimiter, args.every
    ).awaitTermination()
    _print_row_count(table.read(), args.ledger)


@command("archives", "ledger", "--delimiter")
def replace_republished(spark: SparkSession, args: Namespace) -> None:
    """Replace the rows of archives that changed after they were loaded."""
    files_df = list_files(spark, args.archives)
    _show_result(
        ledger.replace_republished(files_df, Table(spark, args.ledger), args.delimiter)
    )


@command("ledger", "typed")
def type_ledger(spark: SparkSession, args: Namespace) -> None:
    """Refresh the typed ledger and its quarantine table."""
    _print_row_count(
        ledger.build_typed(Table(spark, args.ledger), Table(spark, args.typed)),
        args.typed,
    )


@command("typed", "output")
def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Reparse quarantined rows leniently into the tables OUTPUT/recovered and OUTPUT/remaining."""
    recovered, remaining = (
        Table(spark, f"{args.output}/{n}") for n in ("recovered", "remaining")
    )
    quarantine = Table(spark, args.typed).companion(ledger.QUARANTINE)
    _show_result(
        ledger.replay(quarantine.read(), recovered, remaining)
        .groupBy("recovered")
        .count()
    )


@command("typed", "registry", "output", "--as-of", "--date-formats")
def restate(spark: SparkSession, args: Namespace) -> None:
    """Move recoverable rows from quarantine into the typed ledger and republish the reports."""
    typed_table = Table(spark, args.typed)
    rankings_table = Table(spark, args.output)
    insurers_df = read_table(spark, args.registry)
    report_jobs.restate(
        typed_table, insurers_df, rankings_table, args.as_of, args.date_formats
    )
    _show_result(rankings_table.read().orderBy("report", "position"))


@command("archives", "output")
def unpack(spark: SparkSession, args: Namespace) -> None:
    """Extract all archives to UTF-8 files."""
    _show_result(downloads.unpack(list_files(spark, args.archives), args.output))


@command("files", "--delimiter", "--output")
def audit_registry_files(spark: SparkSession, args: Namespace) -> None:
    """Report whether each registry file can be loaded and what would be rejected or cleaned."""
    files_df = list_files(spark, args.files)
    _show_result(deliveries.audit_registry_files(files_df, args.delimiter), args.output)


@command("files", "registry", "--delimiter")
def load_registry(spark: SparkSession, args: Namespace) -> None:
    """Append records from registry files that have not been loaded yet."""
    _print_row_count(
        registry.load_folder(spark, args.files, args.registry, args.delimiter),
        args.registry,
    )


@command("files", "registry", "--delimiter")
def refresh_registry(spark: SparkSession, args: Namespace) -> None:
    """Merge registry files into the registry by registration number."""
    files_df = list_files(spark, args.files)
    _print_row_count(
        registry.refresh(files_df, Table(spark, args.registry), args.delimiter),
        args.registry,
    )


@command("mode", "updates", "registry")
def update_registry(spark: SparkSession, args: Namespace) -> None:
    """Upsert staged rows by id, insert those whose id is new, or append all under new ids."""
    updates_df = read_table(spark, args.updates)
    table = Table(spark, args.registry)
    _print_row_count(_UPDATE_MODES[args.mode](updates_df, table), args.registry)


@command("report", "ledger", "registry", "--as-of", "--output")
def report(spark: SparkSession, args: Namespace) -> None:
    """Show a top-ten report from the raw or typed ledger."""
    ledger_df = read_table(spark, args.ledger)
    insurers_df = read_table(spark, args.registry)
    ranking = reports.run_report(
        _REPORTS_BY_NAME[args.report], ledger_df, insurers_df, args.as_of
    )
    _show_result(ranking.rows, args.output)
    print(f"{ranking.n_malformed} malformed rows were left out")


@command("registry", "term", "--output")
def search_names(spark: SparkSession, args: Namespace) -> None:
    """Search insurers by legal or trade name; write matches to a table or print them as JSON."""
    matches_df = search.find_insurers(read_table(spark, args.registry), args.term)
    if args.output:
        _show_result(matches_df, args.output)
        return
    for row in to_json_records(matches_df).toLocalIterator():
        print(row.record)


@command("registry", "output")
def export_json(spark: SparkSession, args: Namespace) -> None:
    """Write the registry as JSON records to a new folder."""
    _print_row_count(
        exports.export_json(read_table(spark, args.registry), args.output), args.output
    )


@command("registry", "url", "name", "--user")
def export_sql(spark: SparkSession, args: Namespace) -> None:
    """Sync the registry to a SQL database table."""
    sql_table = _get_sql_table(spark, args, key="id")
    _print_row_count(
        exports.export_sql(read_table(spark, args.registry), sql_table), args.name
    )


@command("updates", "url", "name", "output", "--user")
def sync_sql(spark: SparkSession, args: Namespace) -> None:
    """Apply staged registry updates to a SQL table, writing rejected rows under OUTPUT."""
    updates_df = read_table(spark, args.updates)
    sql_table = _get_sql_table(spark, args, key="id")
    _print_row_count(
        exports.sync_updates(updates_df, sql_table, Table(spark, args.output)),
        args.name,
    )


@command("archives", "url", "name", "output", "--user", "--delimiter")
def load_sql(spark: SparkSession, args: Namespace) -> None:
    """Load new archives into a raw (all-string) SQL table, writing rejects under OUTPUT."""
    files_df = list_files(spark, args.archives)
    sql_table = _get_sql_table(spark, args, key=None)
    loaded_df = exports.load_archives(
        files_df, sql_table, Table(spark, args.output), args.delimiter
    )
    _print_row_count(loaded_df, args.name)


@command("query", "tables", "--set", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    query_fn = all_queries()[args.query]
    _show_result(
        query_fn(spark, args.tables, **parse_settings(query_fn, args.set)), args.output
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in all_queries().items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
            for parameter, default in parameters(query_fn).items():
                print(f"    --set {parameter}={'...' if default is None else default}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    with temporary_stages():
        args.run(get_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("balancete", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser(
        "queries", help="List the named queries and their parameters."
    )
    return parser


def _get_remote_folders(args: Namespace) -> RemoteFolders:
    return RemoteFolders(args.ledger_listing, args.registry_listing)


def _get_sql_table(spark: SparkSession, args: Namespace, key: str | None) -> SqlTable:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    return SqlTable(
        spark, args.url, args.name, {k: v for k, v in credentials.items() if v}, key
    )


def _show_result(df: DataFrame, output: str | None = None) -> None:
    if output:
        df = overwrite_table(df, Table(df.sparkSession, output))
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _print_row_count(df: DataFrame, location: str) -> None:
    print(f"{location} holds {df.count()} rows")
