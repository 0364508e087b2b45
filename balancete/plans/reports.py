"""The top-ten reports.

These follow the published rules, including their quirks: a padded registration number forms its
own group, duplicate registry rows multiply a total, and a group with no complete pair of balances
ranks first. ``claims.rank_corrected_claims`` ranks without this double counting.

The ledger is pre-aggregated by registration number before the registry join, so the join size
depends only on the number of insurers and is unaffected by skew in the ledger.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    inline,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from balancete.functions import periods
from balancete.functions.columns import any_of, with_computed_columns
from balancete.functions.periods import ALL_TIME, Period
from balancete.functions.text import contains_all
from balancete.functions.values import fill_missing_label, is_malformed, sum_amounts
from balancete.operators.ranking import top_n_per_group
from balancete.plans import entries
from balancete.schema import CLAIMS_PHRASES
from balancete.scratch import stage
from balancete.session import run_concurrently

log = logging.getLogger(__name__)

REPORT_SIZE = 10


@dataclass(frozen=True)
class Report:
    """A report definition: its row filters, amount expression and output column names."""

    name: str
    period: Callable[[date], Period]
    phrases: tuple[str, ...] = CLAIMS_PHRASES
    amount: Callable[[], Column] = entries.decrease
    key_name: str = "operadora"
    total_name: str = "total_despesa"

    def covers(self) -> Column:
        return contains_all(col("descricao"), self.phrases)

    def order(self) -> list[Column]:
        tiebreakers = (
            asc_nulls_last(name) for name in (self.key_name, "cnpj", "razao_social")
        )
        return [desc_nulls_first(self.total_name), *tiebreakers]


ROLLING_CLAIMS = Report("top_claims_rolling", periods.rolling_months)
QUARTERLY_CLAIMS = Report("top_claims_quarter", periods.previous_quarter)
YEARLY_EXPENSES = Report(
    "top_expenses_year",
    periods.previous_year,
    phrases=(),
    amount=entries.increase,
    key_name="reg_ans",
    total_name="despesa",
)
REPORTS = (ROLLING_CLAIMS, QUARTERLY_CLAIMS, YEARLY_EXPENSES)


class Ranking(NamedTuple):
    """A report's rows in rank order, and the number of malformed ledger rows excluded."""

    rows: DataFrame
    n_malformed: int


def run_report(
    report: Report,
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date | None = None,
    size: int = REPORT_SIZE,
) -> Ranking:
    """Rank insurers as of a date (default: today), parsing only amounts within the period."""

    def aggregate_period() -> tuple[DataFrame, int]:
        totals = stage(
            aggregate_ledger_totals(
                report, ledger, report.period(as_of or date.today())
            )
        )
        return totals, totals.agg(F.sum("n_malformed")).first()[0] or 0

    (totals, n_bad_amounts), n_bad_dates = run_concurrently(
        ledger.sparkSession,
        aggregate_period,
        lambda: _count_malformed_dates(report, ledger),
    )
    n_malformed = n_bad_amounts + n_bad_dates
    level = logging.WARNING if n_malformed else logging.INFO
    log.log(
        level,
        "%s left out %d rows with a malformed date or amount",
        report.name,
        n_malformed,
    )
    return Ranking(rank_totals(report, totals, registry, size), n_malformed)


def aggregate_ledger_totals(
    report: Report, ledger: DataFrame, period: Period, per_quarter: bool = False
) -> DataFrame:
    """Compute a report's ``total``, ``n_rows`` and ``n_malformed`` per untrimmed ``reg_ans``.

    The period filter is pushed down to the scan, as bounds on the date strings or as partition
    pruning on the typed ledger.
    """
    rows = _read_period(ledger.where(report.covers()), period)
    malformed = col("is_malformed")
    keys = ["quarter_start", "reg_ans"] if per_quarter else ["reg_ans"]
    return rows.groupBy(keys).agg(
        sum_amounts(when(~malformed, report.amount())).alias("total"),
        count_if(~malformed).alias("n_rows"),
        count_if(malformed).alias("n_malformed"),
    )


def _read_period(ledger: DataFrame, period: Period) -> DataFrame:
    balances = {
        name: entries.parse_balance(ledger, name) for name in entries.BALANCE_COLUMNS
    }
    malformed = any_of(
        is_malformed(col(raw), col(name))
        for name, raw in entries.BALANCE_COLUMNS.items()
    )
    parsed = with_computed_columns(entries.filter_by_period(ledger, period), **balances)
    return parsed.withColumn("is_malformed", malformed)


def _count_malformed_dates(report: Report, ledger: DataFrame) -> int:
    """Count the report's rows with a malformed date, parsing each distinct date string once.

    These rows could belong to any period, so they are counted for every period.
    """
    if entries.is_typed(ledger):
        return 0
    date_counts = ledger.where(report.covers()).groupBy("data").count()
    malformed = is_malformed(col("data"), entries.parse_statement_date(ledger))
    return date_counts.agg(F.sum(when(malformed, col("count")))).first()[0] or 0


def join_registry_labels(
    report: Report, totals: DataFrame, registry: DataFrame, size: int | None = None
) -> DataFrame:
    """Left-join registry labels to the output of ``aggregate_ledger_totals``.

    Duplicate registry rows multiply the total. If ``size`` is given, groups that cannot rank in
    the top ``size`` may be pruned.
    """
    label_columns = {
        name: fill_missing_label(col(name)) for name in ("cnpj", "razao_social")
    }
    labels = registry.groupBy(trim("registro_ans").alias("key"), *label_columns).agg(
        count("*").alias("copies")
    )
    if size is not None:
        # Labels with the same key and duplicate count tie, so only the first ``size`` can appear.
        labels = top_n_per_group(
            labels, ["key", "copies"], list(label_columns.values()), size, "tie"
        )
    keyed_totals = totals.where(col("n_rows") > 0).withColumn("key", trim("reg_ans"))
    weighted_total = col("total") * coalesce("copies", lit(1))
    return (
        keyed_totals.join(labels, "key", "left")
        .withColumns({**label_columns, report.total_name: weighted_total})
        .withColumnRenamed("reg_ans", report.key_name)
    )


def rank_totals(
    report: Report, totals: DataFrame, registry: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Label the output of ``aggregate_ledger_totals`` and return the top rows in rank order."""
    ranked = (
        join_registry_labels(report, totals, registry, size)
        .orderBy(*report.order())
        .limit(size)
    )
    return ranked.select(*_output_columns(report))


def build_all_reports(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date | None = None,
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Build all three reports in one scan, tagging each row with ``report`` and ``position``."""
    report_periods = {
        report: report.period(as_of or date.today()) for report in REPORTS
    }
    rows = _read_period(
        ledger, Period(min(period.start for period in report_periods.values()))
    )

    def aggregate_report(report: Report) -> Column:
        in_report = report_periods[report].contains(col("date")) & report.covers()
        return struct(
            lit(report.name).alias("report"),
            sum_amounts(when(in_report, report.amount())).alias("total"),
            count_if(in_report).alias("n_rows"),
        )

    grouped = rows.where(~col("is_malformed")).groupBy("reg_ans")
    sums = grouped.agg(array(*map(aggregate_report, REPORTS)).alias("sums"))
    totals = sums.select("reg_ans", inline("sums"))
    layout = replace(YEARLY_EXPENSES, total_name="total")
    labelled = join_registry_labels(layout, totals, registry, size)
    ranked = top_n_per_group(labelled, ["report"], layout.order(), size)
    return ranked.select("report", "position", *_output_columns(layout))


def with_previous_ranking(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each key's best previous position and its total to ``build_all_reports`` output."""
    previous_best = previous.groupBy(
        col("report").alias("of"), col("reg_ans").alias("key")
    ).agg(
        F.min("position").alias("previous_position"),
        min_by("total", "position").alias("previous_total"),
    )
    join_condition = (col("report") == col("of")) & col("reg_ans").eqNullSafe(
        col("key")
    )
    return current.join(previous_best, join_condition, "left").drop("of", "key")


def top_claims_per_quarter(
    ledger: DataFrame, registry: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the quarterly claims report for every quarter in the ledger."""
    totals = aggregate_ledger_totals(
        QUARTERLY_CLAIMS, ledger, ALL_TIME, per_quarter=True
    )
    ranked = _rank_each_quarter(totals, registry, size)
    return ranked.select(
        "quarter_start", "position", *_output_columns(QUARTERLY_CLAIMS)
    )


def top_claims_of_latest_quarter(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: date | None = None,
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Return the quarterly claims report for the latest completed quarter that has claims."""
    completed_quarters = Period(end=periods.first_day_of_quarter(as_of or date.today()))
    totals = aggregate_ledger_totals(
        QUARTERLY_CLAIMS, ledger, completed_quarters, per_quarter=True
    )
    totals = stage(totals.where(col("n_rows") > 0))
    latest = totals.where(
        col("quarter_start") == totals.agg(F.max("quarter_start")).scalar()
    )
    ranked = _rank_each_quarter(latest, registry, size)
    return ranked.select(
        "position", "quarter_start", *_output_columns(QUARTERLY_CLAIMS)
    )


def _rank_each_quarter(totals: DataFrame, registry: DataFrame, size: int) -> DataFrame:
    labelled = join_registry_labels(QUARTERLY_CLAIMS, totals, registry, size)
    return top_n_per_group(labelled, ["quarter_start"], QUARTERLY_CLAIMS.order(), size)


def _output_columns(report: Report) -> list[Column | str]:
    return [
        report.key_name,
        "cnpj",
        "razao_social",
        col(report.total_name).cast("double"),
    ]
