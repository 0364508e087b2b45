"""Analyses of the chart of accounts, where sub-accounts roll up to their parent by code prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    size,
    struct,
    when,
)

from balancete.functions.values import TOTAL_TYPE, sum_amounts, trimmed_key
from balancete.operators.hierarchy import CodeTree, find_ancestors, explode_prefixes
from balancete.plans import entries
from balancete.plans.balances import (
    ACCOUNT_KEY,
    STATEMENT_KEY,
    current_balances,
    filter_mismatches,
)
from balancete.schema import ASSETS, EXPENSES, LIABILITIES
from balancete.scratch import stage


def find_rollup_mismatches(ledger: DataFrame) -> DataFrame:
    """Find parent accounts whose closing balance is not the sum of their direct sub-accounts."""
    account_tree = CodeTree(entries.with_account(ledger), "account")
    totals = account_tree.child_totals(
        current_balances(ledger), STATEMENT_KEY, "closing"
    ).select(
        *ACCOUNT_KEY,
        "closing",
        col("children_total").cast(TOTAL_TYPE).alias("children_closing"),
        "n_children",
    )
    return filter_mismatches(totals, "closing", "children_closing")


def find_unbalanced_statements(ledger: DataFrame) -> DataFrame:
    """Find statements whose closing ``assets`` differ from ``liabilities`` (including equity).

    ``difference`` is null when a statement has a valid row for only one of the two.
    """
    side_codes = {"assets": ASSETS, "liabilities": LIABILITIES}
    balances = current_balances(
        ledger.where(col("cd_conta_contabil").isin(*side_codes.values()))
    )
    closing_exprs = (
        F.max(when(col("account") == code, col("closing"))).alias(side)
        for side, code in side_codes.items()
    )
    assets, liabilities = map(col, side_codes)
    return (
        balances.groupBy(*STATEMENT_KEY)
        .agg(*closing_exprs)
        .where(~assets.eqNullSafe(liabilities))
        .withColumn("difference", (assets - liabilities).cast(TOTAL_TYPE))
    )


def count_expense_signs(ledger: DataFrame) -> DataFrame:
    """Count each insurer's statements with negative and with positive total expenses.

    Under the ``positive`` sign convention an insurer's computed claims are negative, so it ranks
    last in the reports regardless of its size.
    """
    closing = col("closing")
    expense_totals = current_balances(
        ledger.where(col("cd_conta_contabil") == EXPENSES)
    )
    convention = (
        when(col("n_positive") == 0, "negative")
        .when(col("n_negative") == 0, "positive")
        .otherwise("mixed")
    )
    return (
        expense_totals.where(closing != 0)
        .groupBy("insurer")
        .agg(
            count_if(closing < 0).alias("n_negative"),
            count_if(closing > 0).alias("n_positive"),
        )
        .withColumn("convention", convention)
    )


def market_rollup(ledger: DataFrame, levels: int = 4) -> DataFrame:
    """Compute quarterly market totals for every code prefix of up to ``levels`` characters.

    Only leaf accounts are summed, to avoid double counting.
    """
    balances = stage(
        current_balances(ledger).select(*ACCOUNT_KEY, "opening", "closing")
    )
    parent_accounts = CodeTree(balances, "account").inner_codes(balances, STATEMENT_KEY)
    leaf_accounts = balances.join(parent_accounts, list(ACCOUNT_KEY), "left_anti")
    return (
        explode_prefixes(leaf_accounts, "account", "account_prefix", levels)
        .groupBy("quarter_start", "account_prefix")
        .agg(
            count_distinct("insurer").alias("n_insurers"),
            count("*").alias("n_leaves"),
            sum_amounts("opening").alias("opening"),
            sum_amounts("closing").alias("closing"),
        )
    )


def build_chart_of_accounts(ledger: DataFrame) -> DataFrame:
    """List every account in use with its most frequent description, parent and depth."""
    df = entries.with_account(ledger)
    description_counts = df.groupBy("account", "descricao").count()
    sort_key = when(col("descricao").isNotNull(), struct(-col("count"), "descricao"))
    descriptions = description_counts.groupBy("account").agg(
        F.min(sort_key)["descricao"].alias("descricao"),
        count("descricao").alias("n_spellings"),
        F.sum("count").alias("n_rows"),
    )
    insurer_counts = df.groupBy("account").agg(
        count_distinct(trimmed_key(col("reg_ans"))).alias("n_insurers")
    )
    hierarchy = find_ancestors(df, "account").select(
        "account",
        get("ancestors", 0).alias("parent_account"),
        (size("ancestors") + 1).alias("depth"),
    )
    return descriptions.join(insurer_counts, "account").join(hierarchy, "account")
