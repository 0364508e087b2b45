"""Individual discovery, ingestion and reporting steps, each run over a full table.

Each query exposes one step's output, to help trace an unexpected report result to its root cause.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    desc,
    inline,
    lit,
    quarter,
    trim,
)

from balancete.functions import periods, values
from balancete.jobs.ledger import create_ledger
from balancete.operators import merge
from balancete.operators.ordered import with_serial_ids
from balancete.operators.ranking import first_per_group
from balancete.plans import entries, listings, registry, reports, search
from balancete.queries.defaults import AS_OF, SEARCH_TERM
from balancete.schema import (
    LEDGER_COLUMNS,
    LEDGER_FOLDER,
    REGISTRY_COLUMNS,
    REGISTRY_FOLDER,
)
from balancete.sources.dataset import Dataset
from balancete.sources.delimited import DelimitedFiles
from balancete.sources.folders import (
    ARCHIVE_SUFFIX,
    DELIMITED_SUFFIX,
    is_top_level_with_suffix,
)
from balancete.sources.sql_store import SqlTable, get_jdbc_url, generate_unique_name

# File discovery


def recent_year_folders(
    spark: SparkSession, folder: str, year: int = AS_OF.year
) -> DataFrame:
    """Return the ledger archive listings for ``year`` and the two preceding years."""
    target_listings = listings.filter_target_listings(
        Dataset(spark, folder).pages, year
    )
    return target_listings.select("url", "year").dropna().distinct()


def select_file_links(
    spark: SparkSession, folder: str, year: int = AS_OF.year
) -> DataFrame:
    """Extract all archive and registry file links from the target listings."""
    return listings.extract_file_links(
        listings.get_latest_listings(Dataset(spark, folder).pages, year)
    )


def pending_files(
    spark: SparkSession, folder: str, year: int = AS_OF.year
) -> DataFrame:
    """Return the download plan without persisting it: one link per file not yet downloaded."""
    links = select_file_links(spark, folder, year)
    return listings.find_pending_files(links, Dataset(spark, folder).held_files)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files eligible for loading in both download folders."""
    dataset = Dataset(spark, folder)
    archives = dataset.archives.where(is_top_level_with_suffix(ARCHIVE_SUFFIX))
    registry_files = dataset.registry_files.where(
        is_top_level_with_suffix(DELIMITED_SUFFIX)
    )
    return archives.select(
        lit(LEDGER_FOLDER).alias("folder"), "path", "modified_at"
    ).union(registry_files.select(lit(REGISTRY_FOLDER), "path", "modified_at"))


# File parsing


def csv_encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoding used to read each archive member."""
    members = DelimitedFiles.zipped(
        Dataset(spark, folder).archives, headers_only=True
    ).members()
    return members.select("source_file", "member", "encoding").dropna()


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each archive member's raw headers to their normalized column names."""
    members = DelimitedFiles.zipped(
        Dataset(spark, folder).archives, headers_only=True
    ).members()
    header_pairs = inline(arrays_zip("spellings", "header")).alias(
        "spelling", "column_name"
    )
    return members.select("source_file", "member", header_pairs)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records from the registry files, before cleaning."""
    records = DelimitedFiles.plain(Dataset(spark, folder).registry_files).records(
        REGISTRY_COLUMNS
    )
    return records.drop("member", "origin")


def zip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid records from the ledger archives without persisting them."""
    records = DelimitedFiles.zipped(Dataset(spark, folder).archives).records(
        LEDGER_COLUMNS
    )
    return records.drop("origin")


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union all registry files by column name, keeping every column found in any file."""
    staged_files = DelimitedFiles.plain(Dataset(spark, folder).registry_files).staged()
    records, _ = staged_files.all_records(REGISTRY_COLUMNS)
    return records.drop("member", "origin")


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected registry files and records, with the rejection reason and raw text."""
    return (
        DelimitedFiles.plain(Dataset(spark, folder).registry_files)
        .rejects()
        .drop("member")
    )


# Cleaning and storage


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Replace null markers such as ``nan`` and ``None`` in the registry with null."""
    cleaned_columns = {
        name: values.null_if_marker(col(name)) for name in REGISTRY_COLUMNS
    }
    return Dataset(spark, folder).registry.withColumns(cleaned_columns)


def truncate_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate phone numbers and postcodes from the registry files to their column widths."""
    records = csv_scan(spark, folder).select(
        *registry.FILE_ORDER, *registry.FIELD_WIDTHS
    )
    return registry.clean_records(records)


def guard_int64(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry files' sales regions as raw strings and as 64-bit integers."""
    raw_region = col(registry.SALES_REGION)
    records = csv_scan(spark, folder).select(
        *registry.FILE_ORDER, raw_region.alias("written"), raw_region
    )
    return registry.clean_records(records)


def surrogate_id(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a serial id to each registry file record, assuming an empty registry."""
    return with_serial_ids(
        csv_scan(spark, folder).select(*registry.FILE_ORDER), registry.FILE_ORDER
    )


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger to a new string-typed table and read it back."""
    dataset = Dataset(spark, folder)
    table = create_ledger(dataset.target("ledger"))
    table.append(dataset.ledger)
    return table.read()


def add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve the registry schema to include columns found only in the staged updates."""
    dataset = Dataset(spark, folder)
    table = dataset.working_copy("insurer_registry")
    table.add_columns(dataset.updates.drop("seq", "changed_at").schema)
    return table.read()


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the registry with each id's latest staged update upserted, without persisting it."""
    dataset = Dataset(spark, folder)
    latest_updates = first_per_group(
        dataset.updates.dropna(subset="id"), ["id"], [desc("seq")]
    )
    return merge.upsert(
        dataset.registry, latest_updates.drop("seq", "changed_at"), ["id"]
    )


def jdbc_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged updates to a new JDBC table and read them back partitioned by ``seq``."""
    table = SqlTable(
        spark, get_jdbc_url(spark), generate_unique_name("updates"), key="seq"
    )
    # Store timestamps as strings to avoid time zone conversion by Spark or the database.
    changed_at = col("changed_at")
    table.insert(
        Dataset(spark, folder).updates.withColumn(
            "changed_at", changed_at.cast("string")
        )
    )
    return table.read().withColumn("changed_at", changed_at.cast("timestamp_ntz"))


# Ledger value parsing


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the raw ledger columns to the names used in the analyses."""
    raw_ledger = Dataset(spark, folder).ledger.select(*LEDGER_COLUMNS)
    return raw_ledger.toDF(
        "date", "insurer", "account", "description", "opening", "closing"
    )


def trim_key(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct raw registration number in the ledger to its trimmed insurer key."""
    key_counts = (
        Dataset(spark, folder).ledger.groupBy("reg_ans").agg(count("*").alias("n_rows"))
    )
    return key_counts.withColumn("insurer", values.trimmed_key(col("reg_ans")))


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed opening and closing balances of each ledger row."""
    ledger = Dataset(spark, folder).ledger
    parsed_balances = (
        entries.parse_balance(ledger, name).alias(name)
        for name in entries.BALANCE_COLUMNS
    )
    return ledger.select(*entries.BALANCE_COLUMNS.values(), *parsed_balances)


def balance_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the balance increase and decrease for each row that has both balances."""
    return entries.with_balances(Dataset(spark, folder).ledger).select(
        "reg_ans",
        "cd_conta_contabil",
        entries.increase().cast(values.TOTAL_TYPE).alias("increase"),
        entries.decrease().cast(values.TOTAL_TYPE).alias("decrease"),
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct date string in the ledger to its parsed date."""
    date_counts = (
        Dataset(spark, folder).ledger.groupBy("data").agg(count("*").alias("n_rows"))
    )
    return date_counts.withColumn("date", values.parse_date(col("data")))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year and quarter from each ledger date."""
    date_columns = {"year": F.year("date"), "quarter": quarter("date")}
    return parse_date(spark, folder).withColumns(date_columns)


def shift_months(spark: SparkSession, folder: str, months: int = -3) -> DataFrame:
    """Shift each ledger date by ``months`` calendar months (three months back by default)."""
    return parse_date(spark, folder).withColumn("shifted", add_months("date", months))


def quarter_before(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous quarter's year and number for each ledger date."""
    quarter_start = periods.previous_quarter_start(col("date"))
    date_columns = {
        "previous_year": F.year(quarter_start),
        "previous_quarter": quarter(quarter_start),
    }
    return parse_date(spark, folder).withColumns(date_columns)


# Report building


def contains_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger rows whose description contains both medical and hospital claims phrases."""
    return Dataset(spark, folder).ledger.where(entries.is_claim())


def rolling_months(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Filter the ledger to rows dated three months before ``as_of`` or later."""
    return _filter_ledger_by_period(
        Dataset(spark, folder).ledger, periods.rolling_months(as_of)
    )


def previous_quarter(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Filter the ledger to the previous calendar quarter."""
    return _filter_ledger_by_period(
        Dataset(spark, folder).ledger, periods.previous_quarter(as_of)
    )


def previous_year(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Filter the ledger to the previous calendar year."""
    return _filter_ledger_by_period(
        Dataset(spark, folder).ledger, periods.previous_year(as_of)
    )


def scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the ledger to the latest quarter with a row loaded on or after the quarter's start."""
    ledger = Dataset(spark, folder).ledger
    dated_rows = entries.filter_by_period(ledger)
    non_future_rows = dated_rows.where(
        col("quarter_start") <= col("loaded_at").cast("date")
    )
    latest_quarter = non_future_rows.agg(F.max("quarter_start")).scalar()
    return dated_rows.where(col("quarter_start") == latest_quarter).select(
        *ledger.columns
    )


def left_join_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each raw registration number in the ledger to the registry on the trimmed key.

    Unmatched keys are kept. The ledger is aggregated first so hot keys cannot explode the join.
    """
    dataset = Dataset(spark, folder)
    key_counts = dataset.ledger.groupBy("reg_ans").agg(count("*").alias("n_rows"))
    joined = key_counts.join(
        dataset.registry, trim("reg_ans") == trim("registro_ans"), "left"
    )
    return joined.select("reg_ans", "n_rows", "id", "cnpj", "razao_social")


def fill_label(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing registry tax numbers and legal names with the placeholder used in reports."""
    labels = (
        values.fill_missing_label(col(name)).alias(name)
        for name in ("cnpj", "razao_social")
    )
    return Dataset(spark, folder).registry.select("id", *labels)


def sum_balance_change(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all-time balance changes by the yearly report's grouping keys."""
    dataset = Dataset(spark, folder)
    report = reports.YEARLY_EXPENSES
    totals = reports.aggregate_ledger_totals(report, dataset.ledger, periods.ALL_TIME)
    labeled_totals = reports.join_registry_labels(report, totals, dataset.registry)
    return labeled_totals.select("reg_ans", "cnpj", "razao_social", "despesa")


def top_k(
    spark: SparkSession, folder: str, size: int = reports.REPORT_SIZE
) -> DataFrame:
    """Return the top ``size`` insurers by all-time medical and hospital claims."""
    dataset = Dataset(spark, folder)
    report = reports.QUARTERLY_CLAIMS
    totals = reports.aggregate_ledger_totals(report, dataset.ledger, periods.ALL_TIME)
    return reports.rank_totals(report, totals, dataset.registry, size)


# Name search


def ilike_any(spark: SparkSession, folder: str, term: str = "sa_de%ltda") -> DataFrame:
    """Find insurers whose legal or trade name matches a term with LIKE wildcards."""
    return search.find_insurers(Dataset(spark, folder).registry, term)


def json_records(
    spark: SparkSession, folder: str, term: str | None = SEARCH_TERM
) -> DataFrame:
    """Return name search results as JSON records."""
    return registry.to_json_records(
        search.find_insurers(Dataset(spark, folder).registry, term)
    )


def _filter_ledger_by_period(ledger: DataFrame, period: periods.Period) -> DataFrame:
    return entries.filter_by_period(ledger, period).select(*ledger.columns)
