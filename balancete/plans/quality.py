"""Data quality checks on the raw, string-typed ledger for issues that would distort reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    trim,
    when,
    xxhash64,
)

from balancete.functions.columns import all_of, any_of, with_computed_columns
from balancete.functions.text import fold
from balancete.functions.values import (
    is_malformed,
    parse_amount,
    parse_date,
    sum_amounts,
    trimmed_key,
)
from balancete.operators.lookup import LookupTable
from balancete.plans import entries
from balancete.schema import CLAIMS_PHRASES, LEDGER_COLUMNS


def file_profile(ledger: DataFrame) -> DataFrame:
    """Count failures of each quality check per source file. A row may fail several checks."""
    key, parsed_date = col("reg_ans"), col("date")
    balances = [col(name) for name in entries.BALANCE_COLUMNS.values()]
    checks = {
        "missing_keys": trimmed_key(key).isNull(),
        "padded_keys": trimmed_key(key) != key,
        "bad_dates": parsed_date.isNull(),
        "future_dates": parsed_date > col("loaded_at").cast("date"),
        "null_balances": any_of(raw.isNull() for raw in balances),
        "bad_amounts": any_of(is_malformed(raw, parse_amount(raw)) for raw in balances),
    }
    per_load = (
        with_computed_columns(ledger, date=parse_date(col("data")))
        .groupBy("source_file", "loaded_at")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(c).alias(n) for n, c in checks.items()),
        )
    )
    per_file = per_load.groupBy("source_file").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_loads"),
        *(F.sum(name).alias(name) for name in checks),
    )
    row_key = ["source_file", *LEDGER_COLUMNS]
    duplicates = (
        _find_duplicate_candidates(ledger, *row_key)
        .groupBy(*row_key)
        .count()
        .where(col("count") > 1)
    )
    surplus = duplicates.groupBy("source_file").agg(
        F.sum(col("count") - 1).alias("surplus_rows")
    )
    profile = per_file.dropna(subset="source_file").join(surplus, "source_file", "left")
    return profile.fillna({"surplus_rows": 0})


def duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Summarize each group of rows that are duplicates on all six source columns."""
    per_load = (
        _find_duplicate_candidates(ledger, *LEDGER_COLUMNS)
        .groupBy(*LEDGER_COLUMNS, "source_file", "loaded_at")
        .count()
    )
    groups = per_load.groupBy(*LEDGER_COLUMNS).agg(
        F.sum("count").alias("n_copies"),
        count_distinct("source_file").alias("n_files"),
        count("*").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return groups.where(col("n_copies") > 1)


def _find_duplicate_candidates(df: DataFrame, *columns: str) -> DataFrame:
    """Return all rows duplicated on ``columns``, possibly with a few false positives.

    This prefilter shuffles only hashes and leaves few rows to compare in full.
    """
    hashed = df.withColumn("_hash", xxhash64(*columns))
    # Most hashes are unique, so map-side aggregation would only fill memory and spill.
    counts = hashed.select("_hash").repartition("_hash").groupBy("_hash").count()
    duplicate_hashes = counts.where(col("count") > 1).select("_hash")
    return LookupTable(duplicate_hashes, "_hash").sift(hashed).drop("_hash")


def compute_registry_coverage(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the match status and fan-out of the reports' ledger-registry join per insurer."""

    def count_by_insurer(
        variants: DataFrame, key: Column, rows_alias: str, variants_alias: str
    ) -> DataFrame:
        return (
            variants.where(key.isNotNull())
            .groupBy(key.alias("insurer"))
            .agg(F.sum("count").alias(rows_alias), count("*").alias(variants_alias))
        )

    key_variants = ledger.groupBy("reg_ans").count()
    labels = registry.groupBy(
        trim("registro_ans").alias("key"), "cnpj", "razao_social"
    ).count()
    ledger_counts = count_by_insurer(
        key_variants, trim("reg_ans"), "ledger_rows", "ledger_spellings"
    )
    registry_counts = count_by_insurer(
        labels, col("key"), "registry_rows", "label_pairs"
    )

    ledger_rows = col("ledger_rows")
    registry_rows = col("registry_rows")
    status = (
        when(registry_rows == 0, "unregistered")
        .when(ledger_rows == 0, "no_statements")
        .when(registry_rows > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        ledger_counts.join(registry_counts, "insurer", "full")
        .fillna(0)
        .select(
            "insurer",
            ledger_rows,
            registry_rows,
            "ledger_spellings",
            "label_pairs",
            (ledger_rows * greatest(registry_rows, lit(1))).alias("joined_rows"),
            status.alias("status"),
        )
    )


def missed_claims(ledger: DataFrame) -> DataFrame:
    """Find descriptions the claims filter misses due to case, accents, spacing or punctuation.

    Descriptions are highly repetitive, so rows are aggregated first to normalize each only once.
    """
    amount = entries.parse_balance(ledger, "opening") - entries.parse_balance(
        ledger, "closing"
    )
    descriptions = (
        ledger.where(~entries.is_claim())
        .groupBy("descricao")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(trimmed_key(col("reg_ans"))).alias("n_insurers"),
            sum_amounts(amount).alias("missed_amount"),
        )
    )
    normalized = with_computed_columns(descriptions, folded=fold(col("descricao")))
    is_claim = all_of(
        col("folded").contains(fold(lit(phrase))) for phrase in CLAIMS_PHRASES
    )
    return normalized.where(is_claim).drop("folded")


def compute_control_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Compute row, insurer and closing balance totals per group for load reconciliation."""
    return ledger.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_distinct(trimmed_key(col("reg_ans"))).alias("n_insurers"),
        sum_amounts(entries.parse_balance(ledger, "closing")).alias("closing_total"),
    )


def count_daily_outcomes(typed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count rows per load date and outcome: ``accepted`` or the quarantine reason."""
    accepted = typed.select(
        "loaded_at", lit("accepted").alias("outcome"), "vl_saldo_final"
    )
    rejected = quarantine.select("loaded_at", col("reason").alias("outcome"))
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy(col("loaded_at").cast("date").alias("load_day"), "outcome")
        .agg(
            count("*").alias("n_rows"),
            sum_amounts("vl_saldo_final").alias("closing_total"),
        )
    )


def diff_by_source_file(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count rows added and removed per source file, comparing the two versions as multisets."""
    row_key = ["source_file", *LEDGER_COLUMNS]
    combined = before.select(*row_key, lit(False).alias("is_new")).union(
        after.select(*row_key, lit(True))
    )
    row_counts = combined.groupBy(*row_key).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    n_unchanged = least("old", "new")
    return row_counts.groupBy("source_file").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        F.sum(col("old") - n_unchanged).alias("rows_removed"),
        F.sum(col("new") - n_unchanged).alias("rows_added"),
    )
