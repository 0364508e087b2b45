"""Single-pass estimates from mergeable sketches, with a shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    quarter,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from balancete.functions.values import TOTAL_TYPE
from balancete.plans import entries

# Retains 2**14 hashes: exact up to that cardinality, with a standard error of 0.8% above it.
_THETA_LOG_SIZE = 14

# Gives a rank error of about 0.07% at 99% confidence.
_KLL_SIZE = 4096

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def estimate_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct insurer and insurer-account counts per quarter, per year and overall.

    Sketches are built once per quarter and then merged. A merged theta sketch keeps the smallest
    hashes seen, so its estimate is unaffected by row order and duplicates.
    """
    account_code = col("cd_conta_contabil")
    hashed_keys = {
        "n_insurers": xxhash64("insurer"),
        "n_accounts": when(account_code.isNotNull(), xxhash64("insurer", account_code)),
    }
    quarterly_sketches = (
        entries.filter_statement_rows(ledger)
        .select(
            "quarter_start",
            *(column.alias(name) for name, column in hashed_keys.items()),
        )
        .groupBy("quarter_start")
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(name, _THETA_LOG_SIZE).alias(name)
                for name in hashed_keys
            ),
        )
    )
    year = format_string("%04d", F.year("quarter_start"))
    period_labels = array(
        format_string("%s-Q%d", year, quarter("quarter_start")), year, lit("all")
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _THETA_LOG_SIZE)).alias(name)
        for name in hashed_keys
    )
    return (
        quarterly_sketches.withColumn("period", explode(period_labels))
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def estimate_change_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of the balance change per quarter and account class.

    The sketch stores integer cents, so every estimate is a value that occurs in the data.
    """
    changes = entries.with_balances(
        entries.filter_by_period(entries.with_account(ledger))
    ).select(
        "quarter_start",
        substring("account", 1, 1).alias("account_class"),
        (entries.increase() * 100).cast("bigint").alias("cents"),
    )
    sketches = changes.groupBy("quarter_start", "account_class").agg(
        count("*").alias("n_rows"),
        kll_sketch_agg_bigint("cents", _KLL_SIZE).alias("sketch"),
    )
    estimates = {
        name: (kll_sketch_get_quantile_bigint("sketch", lit(rank)) * expr("0.01")).cast(
            TOTAL_TYPE
        )
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
