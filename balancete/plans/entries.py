"""Shared transformations for filtering and parsing ledger rows.

Each step drops invalid rows and adds parsed columns, so a plan parses only what it needs and
applies the cheapest filter first. All steps accept both the raw (all-string) and the typed ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, trunc
from pyspark.sql.types import DateType

from balancete.functions.columns import with_computed_columns
from balancete.functions.periods import ALL_TIME, Period
from balancete.functions.text import contains_all
from balancete.functions.values import parse_amount, parse_date
from balancete.schema import CLAIMS_PHRASES

BALANCE_COLUMNS = {"opening": "vl_saldo_inicial", "closing": "vl_saldo_final"}


def is_typed(ledger: DataFrame) -> bool:
    return ledger.schema["data"].dataType == DateType()


def parse_statement_date(ledger: DataFrame) -> Column:
    """Return the statement date, or null if it is missing or malformed."""
    return col("data") if is_typed(ledger) else parse_date(col("data"))


def parse_balance(ledger: DataFrame, name: str) -> Column:
    """Return the ``opening`` or ``closing`` balance, or null if it is missing or malformed."""
    balance = col(BALANCE_COLUMNS[name])
    return balance if is_typed(ledger) else parse_amount(balance)


def with_insurer(ledger: DataFrame) -> DataFrame:
    """Add ``insurer`` (the trimmed registration number) and drop rows where it is null or empty."""
    return ledger.withColumn("insurer", trim("reg_ans")).where(col("insurer") != "")


def with_account(ledger: DataFrame) -> DataFrame:
    """Add ``account`` and drop rows where it is null or empty."""
    return ledger.withColumn("account", col("cd_conta_contabil")).where(
        col("account") != ""
    )


def filter_by_period(ledger: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep rows with a valid ``date`` in the period, and add its ``quarter_start``."""
    if not is_typed(ledger):
        ledger = ledger.where(period.may_contain_text(col("data")))
        ledger = with_computed_columns(ledger, date=parse_statement_date(ledger))
    else:
        if "quarter_start" in ledger.columns:
            ledger = ledger.where(period.touches_quarter(col("quarter_start")))
        ledger = ledger.withColumn("date", col("data"))
    in_period = ledger.where(period.contains(col("date")))
    return in_period.withColumn("quarter_start", trunc("date", "quarter"))


def with_balances(ledger: DataFrame, *names: str) -> DataFrame:
    """Parse the named balances (both by default) and keep rows where all of them are valid."""
    names = names or tuple(BALANCE_COLUMNS)
    parsed = with_computed_columns(
        ledger, **{name: parse_balance(ledger, name) for name in names}
    )
    return parsed.dropna(subset=names)


def filter_statement_rows(ledger: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep rows with an insurer and a date in the period."""
    return filter_by_period(with_insurer(ledger), period)


def filter_valid_rows(ledger: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep rows with an insurer, a date in the period and both balances."""
    return with_balances(filter_statement_rows(ledger, period))


def filter_claims_rows(ledger: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep valid medical and hospital claims rows, and add their amount as ``claims``."""
    return filter_valid_rows(ledger.where(is_claim()), period).withColumn(
        "claims", decrease()
    )


def is_claim() -> Column:
    return contains_all(col("descricao"), CLAIMS_PHRASES)


def increase() -> Column:
    """Return closing minus opening balance."""
    return col("closing") - col("opening")


def decrease() -> Column:
    """Return opening minus closing balance: the magnitude of expenses, booked as negative."""
    return col("opening") - col("closing")
