"""Current balances, and how they change between loads and between quarters.

The ledger has no primary key. Duplicate loads and later corrections mean that one account of one
statement may have many rows. Its current row is the most recently loaded one.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, struct, when, year

from balancete.functions.periods import ALL_TIME, Period
from balancete.functions.values import TOTAL_TYPE
from balancete.operators.lookup import LookupTable
from balancete.operators.ordered import OrderedRows
from balancete.plans import entries

STATEMENT_KEY = ("insurer", "quarter_start")
ACCOUNT_KEY = (*STATEMENT_KEY, "account")

# An account's current row is the maximum by these columns; the balances are only tie-breakers.
RECENCY_COLUMNS = ("loaded_at", "closing", "opening")

_RAW_KEY_COLUMNS = ("reg_ans", "data")


def latest_first_order() -> list[Column]:
    """Return the sort order that puts an account's current row first."""
    return [desc(name) for name in RECENCY_COLUMNS]


def get_account_versions(ledger: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return every valid version of each account: its key, both balances and ``loaded_at``."""
    valid_rows = entries.filter_valid_rows(entries.with_account(ledger), period)
    return valid_rows.select(*ACCOUNT_KEY, "opening", "closing", "loaded_at")


def current_balances(
    ledger: DataFrame, period: Period = ALL_TIME, by_insurer: bool = False
) -> DataFrame:
    """Deduplicate to each account's current row, with the original row count in ``n_rows``.

    ``by_insurer`` repartitions by insurer, so use it only when no insurer is very large.
    """
    versions = get_account_versions(ledger, period)
    return (
        (versions.repartition("insurer") if by_insurer else versions)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max(struct(*RECENCY_COLUMNS)).alias("row"), count("*").alias("n_rows"))
        .select(*ACCOUNT_KEY, "row.opening", "row.closing", "row.loaded_at", "n_rows")
    )


def restatements(ledger: DataFrame) -> DataFrame:
    """Find every load that changed an account's closing balance from the previous load."""
    reloaded = _find_reloaded_statements(ledger).attach(
        entries.with_account(ledger).select(
            *_RAW_KEY_COLUMNS, "account", "vl_saldo_final", "loaded_at"
        ),
        "left_semi",
    )
    valid_rows = entries.with_balances(
        entries.filter_statement_rows(reloaded), "closing"
    )
    versions = valid_rows.groupBy(*ACCOUNT_KEY, "loaded_at").agg(
        F.max("closing").alias("closing")
    )
    by_load = OrderedRows.of(versions, order=["loaded_at"], keys=ACCOUNT_KEY)
    balance_pairs = by_load.with_previous(
        "previous_closing", col("closing")
    ).rows.select(*ACCOUNT_KEY, "loaded_at", "previous_closing", "closing")
    return filter_mismatches(balance_pairs, "closing", "previous_closing")


def _find_reloaded_statements(ledger: DataFrame) -> LookupTable:
    """Return every raw key and date variant of the statements that appear in multiple loads.

    They are few and cheap to find, and filtering on them avoids parsing and shuffling other rows.
    """
    raw_keys = ledger.groupBy(*_RAW_KEY_COLUMNS).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    )
    window = Window.partitionBy(*STATEMENT_KEY)
    is_reloaded = F.min("first_load").over(window) < F.max("last_load").over(window)
    flagged = entries.filter_statement_rows(raw_keys).withColumn(
        "is_reloaded", is_reloaded
    )
    return LookupTable(
        flagged.where("is_reloaded").select(*_RAW_KEY_COLUMNS), *_RAW_KEY_COLUMNS
    )


def continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance.

    Revenue and expenses reset each year, so first quarters are not checked. Pivoting a year's
    current rows by quarter needs one shuffle, whereas a window over them would need a second.
    """
    quarter_cols = {quarter: f"q{quarter}" for quarter in range(1, 5)}
    version = struct(*RECENCY_COLUMNS, "quarter_start")
    latest_per_quarter = (
        F.max(when(col("quarter") == quarter, version)).alias(name)
        for quarter, name in quarter_cols.items()
    )
    quarter_transitions = (
        struct(
            f"{current}.quarter_start",
            f"{current}.opening",
            col(f"{previous}.closing").alias("previous_closing"),
        )
        for previous, current in pairwise(quarter_cols.values())
    )
    balance_pairs = (
        get_account_versions(ledger)
        .withColumn("quarter", F.quarter("quarter_start"))
        .groupBy("insurer", "account", year("quarter_start"))
        .agg(*latest_per_quarter)
        .select("insurer", "account", inline(array(*quarter_transitions)))
        .select(*ACCOUNT_KEY, "opening", "previous_closing")
    )
    return filter_mismatches(balance_pairs, "opening", "previous_closing")


def filter_mismatches(df: DataFrame, actual_col: str, expected_col: str) -> DataFrame:
    """Keep rows where both amounts are non-null and differ, and add their ``difference``."""
    difference = (col(actual_col) - col(expected_col)).cast(TOTAL_TYPE)
    return df.withColumn("difference", difference).where(col("difference") != 0)
