"""Multivariate anomaly scoring of statements across all their accounts.

A statement's profile is each account's share of its total movement, across all account levels.
Profiles are compared by Hellinger distance, which is also sensitive to small accounts. There are
three signals:

- ``past_distance``: distance from the mean profile of the insurer's earlier statements;
- ``peer_distance``: distance from the mean profile of all insurers of its type in that quarter;
- ``size_change``: absolute log ratio of total movement to the insurer's historical median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    log,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from balancete.functions.arrays import median, squared_norm
from balancete.operators.lookup import LookupTable
from balancete.operators.percentiles import discrete_percentiles
from balancete.plans import entries
from balancete.plans.balances import ACCOUNT_KEY, STATEMENT_KEY, current_balances
from balancete.plans.registry import with_labels
from balancete.scratch import stage
from balancete.session import get_shuffle_partitions

SIGNALS = ("past_distance", "peer_distance", "size_change")

# Statements scoring at or above this threshold are flagged.
ANOMALY_THRESHOLD = 6.0

_PEER_GROUP_KEYS = ("modalidade", "quarter_start")
_MIN_SPREAD = 0.005


def score_statements(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each statement's signals, anomaly ``score`` and ``odd_account``.

    Each signal is converted to a robust z-score around its median over all statements and clipped
    below at zero. The score is the L2 norm of the three z-scores. ``odd_account`` is the account
    that most exceeds its expected share. A statement with no profile to compare is flagged without
    a score, with ``reason`` set to ``dated_after_load``, ``no_usable_balance`` or
    ``no_movement``.
    """
    filings = stage(_summarize_filings(ledger))
    skewed = broadcast(stage(_find_skewed_insurers(filings)))
    accounts = stage(_get_account_movements(ledger, skewed))
    statements = stage(
        with_labels(_compute_statement_sizes(filings, accounts), registry, "modalidade")
    )
    scorable = statements.where(isnull("reason")).drop("reason")
    signals = stage(
        _compute_signals(
            stage(_build_account_profiles(accounts, scorable, skewed)), scorable
        )
    )
    unpivoted = signals.unpivot([], list(SIGNALS), "signal", "value")
    # In a normal distribution, the 84th percentile is one standard deviation above the median.
    stats = discrete_percentiles(
        unpivoted, ["signal"], F.round("value", 3), usual=50, high=84
    )
    z_scores = [
        greatest(
            (col(s.signal) - s.usual) / max(s.high - s.usual, _MIN_SPREAD), lit(0.0)
        )
        for s in sorted(stats.take(len(SIGNALS)))
    ]
    score = F.round(sqrt(squared_norm(array(lit(0.0), *z_scores))), 3)
    scored = signals.withColumns(
        {"score": score, "is_unusual": score >= ANOMALY_THRESHOLD}
    )
    unscored = (
        statements.dropna(subset="reason")
        .drop("size")
        .withColumn("is_unusual", lit(True))
    )
    return scored.unionByName(unscored, allowMissingColumns=True)


def _summarize_filings(ledger: DataFrame) -> DataFrame:
    """Return each statement's row count and latest load timestamp (``last``)."""
    load_stats = ledger.groupBy("reg_ans", "data").agg(
        count("*").alias("n_rows"), F.max("loaded_at").alias("last")
    )
    statements = entries.filter_statement_rows(load_stats).groupBy(*STATEMENT_KEY)
    return statements.agg(F.sum("n_rows").alias("n_rows"), F.max("last").alias("last"))


def _find_skewed_insurers(filings: DataFrame) -> DataFrame:
    """Find insurers with over ``1 / n_buckets`` of all rows; fewer than ``n_buckets`` can qualify.

    Their accounts are salted across ``n_slices`` tasks. Every other insurer's accounts stay
    co-located, so they compress well and aggregate to whole statements before a shuffle.
    """
    n_buckets = 4 * get_shuffle_partitions(filings.sparkSession)
    counts = filings.groupBy("insurer").agg(F.sum("n_rows").alias("count"))
    buckets_needed = col("count") * n_buckets / filings.agg(F.sum("n_rows")).scalar()
    salt_counts = counts.select(
        "insurer", ceil(buckets_needed).cast("int").alias("n_slices")
    )
    return salt_counts.where(col("n_slices") > 1)


def _get_account_movements(ledger: DataFrame, skewed: DataFrame) -> DataFrame:
    """Return the absolute balance change (``movement``) of each account's current row."""
    df = entries.with_insurer(ledger)
    regular_balances = current_balances(
        df.join(skewed, "insurer", "left_anti"), by_insurer=True
    )
    skewed_balances = current_balances(df.join(skewed, "insurer", "left_semi"))
    movement = F.abs(entries.increase()).alias("movement")
    return regular_balances.unionByName(skewed_balances).select(*ACCOUNT_KEY, movement)


def _compute_statement_sizes(filings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each statement's total movement (``size``) and any ``reason`` it cannot be scored."""
    sizes = accounts.groupBy(*STATEMENT_KEY).agg(
        F.sum("movement").cast("double").alias("size")
    )
    reason = (
        when(col("quarter_start") > col("last").cast("date"), "dated_after_load")
        .when(isnull("size"), "no_usable_balance")
        .when(col("size") == 0, "no_movement")
    )
    joined = filings.join(sizes, list(STATEMENT_KEY), "left")
    return joined.select(*STATEMENT_KEY, "size", reason.alias("reason"))


def _build_account_profiles(
    accounts: DataFrame, statements: DataFrame, skewed: DataFrame
) -> DataFrame:
    """Compute the square ``root`` of each account's share and its sum over earlier statements.

    An insurer's statement history is replicated for each salt value, so the join and the running
    sums share one shuffle. No step moves all of a skewed insurer's accounts to one partition.
    """
    salted_key = ["insurer", "slice"]
    n_salts = coalesce("n_slices", lit(1))
    history_entries = collect_list(struct("quarter_start", struct("size", "n_past")))
    histories = (
        statements.withColumn(
            "n_past", count("*").over(_preceding_rows_window("insurer"))
        )
        .groupBy("insurer", "modalidade")
        .agg(map_from_entries(history_entries).alias("history"))
        .join(skewed, "insurer", "left")
        .withColumn("slice", explode(sequence(lit(0), n_salts - 1)))
    )
    stats = try_element_at("history", "quarter_start")
    return (
        accounts.where(col("movement") > 0)
        .join(skewed, "insurer", "left")
        .select(*accounts.columns, pmod(F.hash("account"), n_salts).alias("slice"))
        .join(histories.hint("shuffle_hash"), salted_key)
        .withColumns(
            {"root": sqrt(col("movement") / stats["size"]), "n_past": stats["n_past"]}
        )
        .dropna(subset="n_past")
        .withColumn(
            "past_roots",
            F.sum("root").over(_preceding_rows_window(*salted_key, "account")),
        )
        .fillna({"past_roots": 0.0})
        .select(*ACCOUNT_KEY, "modalidade", "n_past", "root", "past_roots")
    )


def _compute_signals(profiles: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute the anomaly signals. Distances use dot products, so absent accounts need no rows."""
    root = col("root")
    peer_sums = stage(
        profiles.groupBy(*_PEER_GROUP_KEYS, "account").agg(
            F.sum(root).alias("roots"),
            F.sum(root * root).alias("shares"),
            count("*").alias("n"),
        )
    )
    # Each statement's shares sum to 1, so a peer group's shares sum to its statement count.
    peer_groups = peer_sums.groupBy(*_PEER_GROUP_KEYS).agg(
        F.sum("shares").alias("n_peers"),
        (F.sum(F.pow("roots", 2)) / F.pow(F.sum("shares"), 2)).alias("peer_square"),
    )
    peer_groups = LookupTable(peer_groups, *_PEER_GROUP_KEYS)
    peer_root = (col("roots") / col("n_peers")).alias("peer_root")
    peer_means = peer_groups.attach(peer_sums).select(
        *_PEER_GROUP_KEYS, "account", "n", peer_root
    )
    with_peers = LookupTable(peer_means, *_PEER_GROUP_KEYS, "account").attach_counted(
        profiles, "n"
    )

    expected = coalesce(try_divide("past_roots", "n_past"), "peer_root")
    residual = struct(F.round(root - expected, 9), "account")
    dot_products = with_peers.groupBy(*STATEMENT_KEY, "n_past").agg(
        F.sum(root * col("past_roots")).alias("past_dot"),
        F.sum(root * col("peer_root")).alias("peer_dot"),
        max_by("account", residual).alias("odd_account"),
    )
    joined = peer_groups.attach(statements).join(
        dot_products.hint("merge"), list(STATEMENT_KEY)
    )

    # Adding a unit vector to a sum increases its squared norm by 1 plus twice their dot product.
    past_norm_sq = F.sum(1 + 2 * col("past_dot")).over(
        _preceding_rows_window("insurer")
    )
    median_size = median(collect_list("size").over(_preceding_rows_window("insurer")))
    return joined.select(
        *STATEMENT_KEY,
        "modalidade",
        _distance_from_dot_product(
            try_divide("past_dot", "n_past"),
            try_divide(past_norm_sq, F.pow("n_past", 2)),
        ).alias("past_distance"),
        _distance_from_dot_product(col("peer_dot"), col("peer_square")).alias(
            "peer_distance"
        ),
        F.round(F.abs(log(col("size") / median_size)), 6).alias("size_change"),
        "odd_account",
    )


def _distance_from_dot_product(dot_product: Column, other_norm_sq: Column) -> Column:
    """Compute the Euclidean distance from a unit vector to a vector with the given squared norm."""
    return F.round(sqrt(F.abs(1 - 2 * dot_product + other_norm_sq)), 6)


def _preceding_rows_window(*keys: str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("quarter_start")
    return window.rowsBetween(Window.unboundedPreceding, -1)
