"""Gaps and delays in insurers' quarterly statement filings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, datediff, last_day, lead

from balancete.functions import periods
from balancete.functions.periods import Period, to_quarter_index, quarter_index_to_date
from balancete.operators.percentiles import discrete_percentiles
from balancete.plans import entries


def find_filing_gaps(ledger: DataFrame, last_quarter: date) -> DataFrame:
    """Find ranges of missing quarters from each insurer's first filing through ``last_quarter``."""
    end = periods.calendar_quarter(last_quarter).end
    end_index = to_quarter_index(periods.date_literal(end))
    filed_quarters = (
        entries.filter_statement_rows(ledger, Period(end=end))
        .select("insurer", "quarter_start")
        .distinct()
        .withColumn("filed", to_quarter_index("quarter_start"))
    )
    next_filed = lead("filed").over(Window.partitionBy("insurer").orderBy("filed"))
    gap_start = col("filed") + 1
    gap_end = coalesce("next_filed", end_index) - 1
    return (
        filed_quarters.withColumn("next_filed", next_filed)
        .where(gap_start <= gap_end)
        .select(
            "insurer",
            quarter_index_to_date(gap_start).alias("gap_start"),
            quarter_index_to_date(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).alias("n_quarters"),
            col("next_filed").isNull().alias("is_open"),
        )
    )


def compute_filing_delays(ledger: DataFrame) -> DataFrame:
    """Compute exact per-quarter percentiles of days from quarter end to first statement load."""
    arrivals = (
        entries.filter_statement_rows(ledger)
        .groupBy("insurer", "quarter_start")
        .agg(F.min("loaded_at").cast("date").alias("arrived"))
    )
    delay_days = datediff("arrived", last_day(add_months("quarter_start", 2)))
    percentiles = discrete_percentiles(
        arrivals,
        ["quarter_start"],
        delay_days,
        median_days=50,
        p95_days=95,
        max_days=100,
    )
    return percentiles.withColumnRenamed("count", "n_insurers")
