"""Medical and hospital claims per insurer, and market metrics derived from them.

Every plan first aggregates the ledger to one row per insurer and period. Windows partitioned by
insurer therefore hold one row per quarter or year, however many ledger rows the insurer has.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    last,
    min_by,
    months_between,
    sequence,
    struct,
    trim,
    trunc,
    when,
)

from balancete.functions import periods
from balancete.functions.periods import ALL_TIME, Period, date_literal, to_quarter_index
from balancete.functions.values import TOTAL_TYPE, safe_divide, sum_amounts
from balancete.operators.hierarchy import explode_prefixes
from balancete.operators.lookup import LookupTable
from balancete.operators.ordered import OrderedRows
from balancete.operators.ranking import first_per_group, top_n_per_group
from balancete.plans import entries
from balancete.plans.balances import ACCOUNT_KEY, STATEMENT_KEY, latest_first_order
from balancete.plans.registry import with_labels
from balancete.plans.reports import REPORT_SIZE
from balancete.schema import PREMIUMS_PHRASE
from balancete.scratch import stage


def quarterly_claims(ledger: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Compute ``n_rows``, ``claims`` and ``last_loaded_at`` per insurer and quarter."""
    return (
        entries.filter_claims_rows(ledger, period)
        .groupBy("insurer", "quarter_start")
        .agg(
            count("*").alias("n_rows"),
            sum_amounts("claims").alias("claims"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def aggregate_yearly_claims(ledger: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``claims`` per insurer and year."""
    return (
        entries.filter_claims_rows(ledger)
        .groupBy("insurer", F.year("date").alias("year"))
        .agg(count("*").alias("n_rows"), sum_amounts("claims").alias("claims"))
    )


def get_quarterly_claims_with_names(
    ledger: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return quarterly claims with each insurer's current tax ID and legal name."""
    enriched = with_labels(quarterly_claims(ledger), registry, "cnpj", "razao_social")
    return enriched.select(
        "insurer", "quarter_start", "cnpj", "razao_social", "n_rows", "claims"
    )


def join_claims_to_registry_as_of(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Join quarterly claims to the registry update in effect as of each quarter's end.

    Only an insurer's last update of each quarter can be in effect at a quarter's end. Those
    updates are unioned with the claims and forward-filled, which avoids a range join.
    """
    dated_updates = updates.where(col("changed_at").isNotNull()).withColumns(
        {
            "insurer": trim("registro_ans"),
            "quarter_start": trunc(col("changed_at").cast("date"), "quarter"),
        }
    )
    keys = ["insurer", "quarter_start"]
    latest = first_per_group(
        dated_updates, keys, [desc("changed_at"), desc("seq")]
    ).select(*keys, struct("seq", "razao_social", "uf").alias("update"))
    timeline = quarterly_claims(ledger).unionByName(latest, allowMissingColumns=True)
    as_of_window = Window.partitionBy("insurer").orderBy("quarter_start")
    effective_update = last("update", ignorenulls=True).over(as_of_window)
    enriched = timeline.withColumn("update", effective_update).where(
        col("claims").isNotNull()
    )
    return enriched.select(*keys, "claims", "update.*")


def rank_rolling_claims(
    ledger: DataFrame, start: date, end: date, months: int = 3, top_n: int = REPORT_SIZE
) -> DataFrame:
    """Rank the top insurers for each monthly ``as_of`` date from ``start`` to ``end``.

    Each rolling window runs from ``months`` months before its date to that date, inclusive.
    """
    period = Period(periods.shift_months(start, -months), end + timedelta(days=1))
    daily = entries.filter_claims_rows(ledger, period).groupBy("insurer", "date")
    as_of_dates = sequence(
        date_literal(start), date_literal(end), expr("INTERVAL 1 MONTH")
    )
    window_ends = F.filter(
        as_of_dates,
        lambda as_of: col("date").between(add_months(as_of, -months), as_of),
    )
    totals = (
        daily.agg(sum_amounts("claims").alias("claims"))
        .withColumn("as_of", explode(window_ends))
        .groupBy("as_of", "insurer")
        .agg(sum_amounts("claims").alias("claims"))
    )
    ranked = top_n_per_group(totals, ["as_of"], _claims_rank_order(), top_n)
    return ranked.select("as_of", "position", "insurer", "claims")


def rank_corrected_claims(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date | None = None,
    top_n: int = REPORT_SIZE,
) -> DataFrame:
    """Rank insurers by the previous quarter's claims, without double counting.

    Only each account's current row is used, and parents of other claims accounts are excluded.
    """
    quarter = periods.previous_quarter(as_of or date.today())
    valid_rows = entries.filter_valid_rows(entries.with_account(ledger), quarter)
    valid_rows = valid_rows.withColumn("is_claim", entries.is_claim())
    current = first_per_group(
        valid_rows, ACCOUNT_KEY, [*latest_first_order(), desc("is_claim")]
    )
    accounts = stage(
        current.where("is_claim").select(
            *ACCOUNT_KEY, entries.decrease().alias("claims")
        )
    )
    prefixes = explode_prefixes(accounts, "account", "prefix").where(
        "prefix <> account"
    )
    parent_accounts = prefixes.select(
        "insurer", col("prefix").alias("account")
    ).distinct()
    totals = (
        accounts.join(parent_accounts, ["insurer", "account"], "left_anti")
        .groupBy(*STATEMENT_KEY)
        .agg(sum_amounts("claims").alias("claims"))
    )
    enriched = with_labels(totals, registry, "cnpj", "razao_social")
    ranked = top_n_per_group(enriched, ["quarter_start"], _claims_rank_order(), top_n)
    return ranked.select("position", "insurer", "cnpj", "razao_social", "claims")


def rank_insurers_by_year(ledger: DataFrame) -> DataFrame:
    """Rank all insurers by yearly claims, with the cumulative market share at each rank.

    Tied insurers are grouped before ranking, and no year is sorted in a single task.
    """
    yearly = stage(aggregate_yearly_claims(ledger).drop("n_rows"))
    tie_groups = yearly.groupBy("year", "claims").agg(
        count("*").alias("n_tied"), sum_amounts("claims").alias("tied_claims")
    )
    ordered = OrderedRows.of(
        tie_groups.withColumn("order", -col("claims")), ["order"], ["year"]
    )
    running_totals = ordered.with_running_sums(
        n_so_far=col("n_tied"), cumulative_claims=col("tied_claims")
    ).rows
    # Small enough to broadcast: one row per calendar year.
    market_totals = broadcast(
        yearly.groupBy("year").agg(sum_amounts("claims").alias("market"))
    )
    ranks = running_totals.join(market_totals, "year").select(
        "year",
        "claims",
        (col("n_so_far") - col("n_tied") + 1).alias("claims_rank"),
        col("cumulative_claims").cast(TOTAL_TYPE),
        safe_divide(col("cumulative_claims"), col("market")).alias("cumulative_share"),
    )
    previous_year_window = (
        Window.partitionBy("insurer").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        LookupTable(ranks, "year", "claims")
        .attach(yearly)
        .select(
            "year",
            "insurer",
            "claims",
            "claims_rank",
            "cumulative_claims",
            "cumulative_share",
            F.max("claims_rank").over(previous_year_window).alias("previous_rank"),
        )
    )


def compute_quarterly_growth(ledger: DataFrame) -> DataFrame:
    """Compare claims quarter over quarter and year over year; missing quarters are not filled."""
    window = Window.partitionBy("insurer").orderBy("number")

    def sum_claims_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("claims").over(window.rangeBetween(start_offset, end_offset))

    year_ago = sum_claims_between(-4, -4)
    return (
        quarterly_claims(ledger)
        .withColumn("number", to_quarter_index("quarter_start"))
        .select(
            "insurer",
            "quarter_start",
            "claims",
            sum_claims_between(-1, -1).alias("previous_claims"),
            year_ago.alias("year_ago_claims"),
            safe_divide(col("claims") - year_ago, F.abs(year_ago)).alias(
                "yearly_growth"
            ),
            sum_claims_between(-3, 0).alias("trailing_claims"),
        )
    )


def compute_claims_development(ledger: DataFrame) -> DataFrame:
    """Compute each quarter's cumulative market claims by the month its statements were loaded.

    ``month_no`` is 1 for the month after the quarter. ``known_share`` is the fraction of the
    current total loaded by the end of that month, which indicates how reliable an early report is.
    """
    load_month = trunc(col("loaded_at").cast("date"), "month")
    development_month = months_between(load_month, add_months("quarter_start", 2)).cast(
        "int"
    )
    window = Window.partitionBy("quarter_start")
    return (
        entries.filter_claims_rows(ledger)
        .groupBy("quarter_start", development_month.alias("month_no"))
        .agg(count("*").alias("n_rows"), sum_amounts("claims").alias("claims"))
        .withColumn("known_claims", F.sum("claims").over(window.orderBy("month_no")))
        .withColumn(
            "known_share",
            safe_divide(col("known_claims"), F.sum("claims").over(window)),
        )
    )


def loss_ratios(ledger: DataFrame) -> DataFrame:
    """Compute the yearly ratio of claims to premium income; null unless that income is positive."""
    is_premium = col("descricao").contains(PREMIUMS_PHRASE)
    totals = (
        entries.filter_valid_rows(ledger.where(entries.is_claim() | is_premium))
        .groupBy("insurer", F.year("date").alias("year"))
        .agg(
            sum_amounts(when(entries.is_claim(), entries.decrease())).alias("claims"),
            sum_amounts(when(is_premium, entries.increase())).alias("premiums"),
        )
    )
    loss_ratio = safe_divide(col("claims"), col("premiums"))
    return totals.withColumn("loss_ratio", when(col("premiums") > 0, loss_ratio))


def build_market_cube(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Cube claims by year, state and insurer type; rolled-up dimensions are null in subtotals."""
    return (
        with_labels(aggregate_yearly_claims(ledger), registry, "uf", "modalidade")
        .cube("year", "uf", "modalidade")
        .agg(
            sum_amounts("claims").alias("claims"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("insurer").alias("n_insurers"),
        )
    )


def compute_state_concentration(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the market leader, top-four share and Herfindahl index per year and state."""
    positive_claims = aggregate_yearly_claims(ledger).where(col("claims") > 0)
    insurers = stage(with_labels(positive_claims, registry, "uf"))
    market_keys = ["year", "uf"]
    totals = insurers.groupBy(*market_keys).agg(
        count("*").alias("n_insurers"),
        sum_amounts("claims").alias("claims"),
        F.sum(F.pow("claims", 2)).alias("squares"),
    )
    top4_totals = (
        top_n_per_group(insurers, market_keys, _claims_rank_order(), 4)
        .groupBy(*market_keys)
        .agg(
            min_by("insurer", "position").alias("leader"),
            sum_amounts("claims").alias("top4"),
        )
    )
    return totals.join(top4_totals, market_keys).select(
        *market_keys,
        "n_insurers",
        "claims",
        "leader",
        safe_divide(col("top4"), col("claims")).alias("top4_share"),
        (col("squares") / F.pow("claims", 2)).alias("hhi"),
    )


def sample_monetary_units(
    ledger: DataFrame, year: int, n_points: int = 200
) -> DataFrame:
    """Sample a year's claims accounts for audit, with probability proportional to their amounts.

    Uses systematic sampling: evenly spaced points along the cumulative sum of absolute claims
    select the accounts. Decimal arithmetic assigns points on an interval boundary exactly.
    """
    claims_rows = entries.filter_claims_rows(ledger, periods.calendar_year(year))
    accounts = (
        claims_rows.withColumn("account", col("cd_conta_contabil"))
        .dropna(subset="account")
        .groupBy(F.year("date").alias("year"), *ACCOUNT_KEY)
        .agg(sum_amounts("claims").alias("claims"))
    )
    accounts = stage(accounts.where(col("claims") != 0))
    weight = F.abs("claims")
    intervals = (
        OrderedRows.of(accounts, ACCOUNT_KEY, ["year"])
        .with_running_sums(end=weight)
        .rows
    )
    intervals = intervals.withColumn(
        "whole", accounts.agg(sum_amounts(weight)).scalar()
    )

    def count_points_before(offset: Column) -> Column:
        # Point k lies before the offset if (2k - 1) * whole < 2 * n_points * offset.
        numerator = offset * 2 * n_points + col("whole") - expr("0.01")
        return call_function("div", numerator, col("whole") * 2)

    n_hits = count_points_before(col("end")) - count_points_before(col("end") - weight)
    sample = intervals.select(
        *ACCOUNT_KEY, "claims", n_hits.cast("int").alias("n_hits")
    )
    return sample.where(col("n_hits") > 0)


def _claims_rank_order() -> list[Column]:
    return [desc("claims"), asc("insurer")]
