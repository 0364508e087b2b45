"""Ledger validation, quarantine recovery, enrichment and pivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    trim,
    trunc,
    when,
    year,
)

from balancete.functions import values
from balancete.functions.columns import any_of, column, with_computed_columns
from balancete.functions.values import (
    TOTAL_TYPE,
    fill_missing_label,
    is_malformed,
    sum_amounts,
    trimmed_key,
)
from balancete.operators.lookup import LookupTable
from balancete.plans import entries
from balancete.plans.registry import get_latest_records


def get_typed_rows(ledger: DataFrame) -> DataFrame:
    """Return parsed rows with a valid date and no malformed balance, adding ``quarter_start``."""
    return validate_rows(ledger).dropna(subset="quarter_start").drop("_fault")


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_rows``, with their raw values and a ``reason``."""
    failed = validated.dropna(subset="_fault")
    error_columns = {
        name: col("_fault")[name] for name in failed.schema["_fault"].dataType.names
    }
    return failed.withColumns(error_columns).drop("quarter_start", "_fault")


def validate_rows(ledger: DataFrame) -> DataFrame:
    """Parse all rows. Invalid rows get a null ``quarter_start`` and raw values in ``_fault``."""
    balances = entries.BALANCE_COLUMNS.values()
    parsers = {
        "data": values.parse_date,
        **dict.fromkeys(balances, values.parse_amount),
    }
    parsed = with_computed_columns(
        ledger, **{f"_{n}": parse(col(n)) for n, parse in parsers.items()}
    )
    reason = (
        when(col("data").isNull(), "missing_date")
        .when(col("_data").isNull(), "bad_date")
        .when(
            any_of(is_malformed(col(n), col(f"_{n}")) for n in balances), "bad_amount"
        )
    )
    return parsed.select(
        when(reason.isNull(), trunc("_data", "quarter")).alias("quarter_start"),
        *(
            column(f"_{name}" if name in parsers else name).alias(name)
            for name in ledger.columns
        ),
        when(reason.isNotNull(), struct(*parsers, reason.alias("reason"))).alias(
            "_fault"
        ),
    )


def parse_leniently(
    quarantine: DataFrame, date_formats: Sequence[str] = values.DATE_FORMATS
) -> DataFrame:
    """Reparse quarantined rows, allowing extra date formats and dots as thousands separators.

    Adds ``parsed_date``, ``opening``, ``closing`` and a ``recovered`` flag.
    """
    parsed = with_computed_columns(
        quarantine,
        parsed_date=values.parse_date_leniently(col("data"), date_formats),
        **{
            n: values.parse_amount_leniently(col(raw))
            for n, raw in entries.BALANCE_COLUMNS.items()
        },
    )
    has_bad_amount = any_of(
        is_malformed(col(raw), col(n)) for n, raw in entries.BALANCE_COLUMNS.items()
    )
    return parsed.withColumn(
        "recovered", col("parsed_date").isNotNull() & ~has_bad_amount
    )


def split_recovered(
    quarantine: DataFrame, date_formats: Sequence[str] = values.DATE_FORMATS
) -> tuple[DataFrame, DataFrame]:
    """Reparse leniently and split into recovered rows (typed, with ``reason``) and invalid rows."""
    raw_to_parsed = {
        "data": "parsed_date",
        **{raw: name for name, raw in entries.BALANCE_COLUMNS.items()},
    }
    packed = quarantine.select(struct("*").alias("row"), *raw_to_parsed)
    reparsed = parse_leniently(packed, date_formats)
    recovered = reparsed.where("recovered").select(
        trunc("parsed_date", "quarter").alias("quarter_start"),
        *(
            (
                col(raw_to_parsed[name]) if name in raw_to_parsed else col("row")[name]
            ).alias(name)
            for name in quarantine.columns
        ),
    )
    return recovered, reparsed.where(~col("recovered")).select("row.*")


def compute_recovery_impact(typed: DataFrame) -> DataFrame:
    """Compute row counts and claims totals before and after recovery, per insurer and quarter."""
    was_recovered = col("reason").isNotNull()
    change = entries.parse_balance(typed, "opening") - entries.parse_balance(
        typed, "closing"
    )
    claims = when(entries.is_claim(), change)
    insurer = coalesce(trim("reg_ans"), lit("")).alias("insurer")
    return typed.groupBy(insurer, "quarter_start").agg(
        count("*").alias("n_rows"),
        count_if(was_recovered).alias("n_recovered"),
        sum_amounts(when(~was_recovered, claims)).alias("claims_before"),
        sum_amounts(claims).alias("claims_after"),
    )


def enrich_ledger(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each ledger row exactly once, with its insurer labels, period and balance change."""
    change = entries.parse_balance(ledger, "closing") - entries.parse_balance(
        ledger, "opening"
    )
    rows = ledger.select(
        "source_file",
        trimmed_key(col("reg_ans")).alias("insurer"),
        entries.parse_statement_date(ledger).alias("date"),
        "cd_conta_contabil",
        change.cast(TOTAL_TYPE).alias("balance_change"),
    )
    labels = LookupTable(
        get_latest_records(registry, "id", "cnpj", "razao_social"), "insurer"
    )
    return labels.attach(rows).select(
        "source_file",
        "insurer",
        col("id").alias("registry_id"),
        fill_missing_label(col("cnpj")).alias("cnpj"),
        fill_missing_label(col("razao_social")).alias("razao_social"),
        year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        "cd_conta_contabil",
        "balance_change",
    )


def pivot_expenses_by_quarter(ledger: DataFrame) -> DataFrame:
    """Sum balance changes over all accounts per insurer and year, with one column per quarter."""
    quarterly = (
        entries.filter_valid_rows(ledger)
        .groupBy("insurer", "quarter_start")
        .agg(sum_amounts(entries.increase()).alias("change"))
    )
    quarter_columns = (
        sum_amounts(when(F.quarter("quarter_start") == quarter, col("change"))).alias(
            f"q{quarter}"
        )
        for quarter in range(1, 5)
    )
    return quarterly.groupBy("insurer", year("quarter_start").alias("year")).agg(
        *quarter_columns, sum_amounts("change").alias("despesa")
    )
