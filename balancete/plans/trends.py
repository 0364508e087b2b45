"""Time series analysis of each insurer's quarterly claims: trends, outliers and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from balancete.functions import periods
from balancete.functions.arrays import median, twice_median
from balancete.functions.columns import with_computed_columns
from balancete.functions.periods import Period, date_literal, to_quarter_index
from balancete.operators.percentiles import discrete_percentiles
from balancete.plans.claims import quarterly_claims
from balancete.scratch import stage

_MIN_QUARTERS_FOR_FIT = 4
_MIN_QUARTERS_FOR_BASELINE = 6
_RECENT_QUARTERS = 5


def fit_trend_lines(ledger: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Fit a least-squares line to each insurer's claims, with quarters indexed from 0."""
    period = Period(date(first_year, 1, 1), date(last_year + 1, 1, 1))
    x = to_quarter_index("quarter_start") - 4 * first_year
    trend_lines = (
        quarterly_claims(ledger, period)
        .groupBy("insurer")
        .agg(
            count("*").cast("int").alias("n_quarters"),
            regr_slope("claims", x).alias("slope"),
            regr_intercept("claims", x).alias("intercept"),
        )
    )
    return trend_lines.where(col("n_quarters") >= _MIN_QUARTERS_FOR_FIT)


def find_outlier_quarters(ledger: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Return quarters whose claims are more than ``mad_threshold`` MADs from the insurer's median.

    The median is scaled by 2 and the median absolute deviation (MAD) by 4, so that fractional
    cents are not lost to rounding before the comparison.
    """
    series = (
        quarterly_claims(ledger)
        .groupBy("insurer")
        .agg(collect_list(struct("quarter_start", "claims")).alias("quarters"))
    )
    series = series.where(size("quarters") >= _MIN_QUARTERS_FOR_BASELINE)
    series = with_computed_columns(
        series, median_2=twice_median(col("quarters.claims"))
    )
    doubled_deviations = transform(
        "quarters.claims", lambda claims: F.abs(claims * 2 - col("median_2"))
    )
    series = with_computed_columns(series, mad_4=twice_median(doubled_deviations))
    return (
        series.select("insurer", inline("quarters"), "median_2", "mad_4")
        .where(
            F.abs(col("claims") * 4 - col("median_2") * 2)
            > col("mad_4") * mad_threshold
        )
        .select(
            "insurer",
            "quarter_start",
            "claims",
            (col("median_2").cast("double") / 2).alias("median_claims"),
            (col("mad_4").cast("double") / 4).alias("mad"),
        )
    )


def forecast(ledger: DataFrame, quarter: date) -> DataFrame:
    """Forecast each insurer's claims for a quarter from the preceding quarters.

    Claims are modelled as the insurer's own level times a market index that captures seasonality
    and growth. Medians are used throughout, since duplicate loads create extreme outlier quarters.
    The ``actual`` claims are included where available, but are not used in the forecast.
    """
    target = periods.calendar_quarter(quarter)
    age = to_quarter_index(date_literal(target.start)) - to_quarter_index(
        "quarter_start"
    )
    observed = quarterly_claims(ledger, Period(end=target.end))
    observed = stage(observed.select("insurer", age.alias("age"), "claims"))
    history = (
        observed.where(col("age") > 0)
        .groupBy("insurer")
        .agg(
            collect_list(struct("age", col("claims").cast("double").alias("y"))).alias(
                "past"
            )
        )
        .where(size("past") >= _MIN_QUARTERS_FOR_FIT)
    )

    # The market index has one row per calendar quarter, so it is safe to broadcast.
    market_index = stage(_compute_market_index(history))
    indexed_history = history.select("insurer", inline("past")).join(
        broadcast(market_index), "age", "left"
    )
    level = col("y") / coalesce("index", lit(1.0))
    latest_first = sort_array(collect_list(struct("age", level.alias("level"))))
    levels = indexed_history.groupBy("insurer").agg(
        latest_first["level"].alias("levels")
    )
    next_index = coalesce(_forecast_market_index(market_index).scalar(), lit(1.0))
    forecasts = levels.select(
        "insurer",
        size("levels").alias("n_quarters"),
        (median(F.slice("levels", 1, _RECENT_QUARTERS)) * next_index).alias("forecast"),
    )
    actuals = observed.where(col("age") == 0).select(
        "insurer", col("claims").alias("actual")
    )
    return forecasts.join(actuals, "insurer", "left")


def _compute_market_index(history: DataFrame) -> DataFrame:
    """Compute the median ratio of insurers' claims to their own median, per ``age`` in quarters."""
    points = with_computed_columns(history, usual=median(col("past.y"))).select(
        "usual", inline("past")
    )
    ratio = try_divide("y", "usual")
    valid_ratio = when(ratio.between(0.1, 10), F.round(ratio, 3))
    return discrete_percentiles(points, ["age"], valid_ratio, index=50).drop("count")


def _forecast_market_index(market_index: DataFrame) -> DataFrame:
    """Scale the year-ago index by median year-over-year growth, or fall back to the latest index."""
    season_window = Window.partitionBy(col("age") % 4).orderBy("age")
    growth = col("index") / F.max("index").over(season_window.rangeBetween(4, 4))
    year_ago_index = F.max(when(col("age") == 4, col("index")))
    projected = year_ago_index * coalesce(F.median("growth"), lit(1.0))
    return market_index.withColumn("growth", growth).agg(
        coalesce(projected, min_by("index", "age"))
    )
