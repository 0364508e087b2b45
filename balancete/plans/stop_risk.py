"""Churn model that predicts which insurers are likely to stop filing."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    log,
    try_divide,
    when,
)

from balancete.functions import periods
from balancete.functions.arrays import median
from balancete.functions.periods import Period, date_literal, to_quarter_index
from balancete.functions.values import clamp
from balancete.plans import entries
from balancete.schema import REVENUE
from balancete.scratch import stage, stage_model

# Summary accounts used to derive the model's features.
_ACCOUNTS = {"revenue": REVENUE, "care_costs": "41"}

_HORIZON_QUARTERS = 4


def stop_risks(ledger: DataFrame, quarter: date) -> DataFrame:
    """Score each insurer that filed in a quarter by its ``risk`` of no longer filing a year later.

    Trains a logistic regression on every earlier statement whose outcome was known by that
    quarter, with the ratio of care costs to revenue and revenue growth as features. ``stopped``
    is the observed outcome: no statement a year later or in the quarter after that. It is not
    used for scoring.
    """
    start = periods.first_day_of_quarter(quarter)
    statements = stage(_aggregate_statements(ledger, start))
    examples = stage(_with_features(statements.where(col("offset") <= 0)))
    training_set = examples.where(col("offset") + _HORIZON_QUARTERS <= 0)
    scored = _train_and_score(examples.where(col("offset") == 0), training_set)

    outcomes = statements.groupBy("insurer").agg(
        (F.max("offset") < _HORIZON_QUARTERS).alias("stopped")
    )
    return scored.select("insurer", "risk").join(outcomes, "insurer")


def _aggregate_statements(ledger: DataFrame, start: date) -> DataFrame:
    """Compute absolute balance changes per statement; ``offset`` counts quarters from ``start``."""
    observation_period = Period(
        end=periods.shift_months(start, 3 * (_HORIZON_QUARTERS + 2))
    )
    change = entries.parse_balance(ledger, "closing") - entries.parse_balance(
        ledger, "opening"
    )
    offset = to_quarter_index("quarter_start") - to_quarter_index(date_literal(start))
    # Use max rather than sum so that duplicate loads of a statement do not inflate its amounts.
    account_changes = (
        F.max(
            when(col("cd_conta_contabil") == code, F.abs(change).cast("double"))
        ).alias(name)
        for name, code in _ACCOUNTS.items()
    )
    statements = entries.filter_statement_rows(ledger, observation_period).groupBy(
        "insurer", "quarter_start"
    )
    return statements.agg(*account_changes).withColumn("offset", offset)


def _with_features(statements: DataFrame) -> DataFrame:
    """Compute point-in-time features for each statement and derive its label from later filings."""
    insurer_window = Window.partitionBy("insurer")
    history_window = insurer_window.orderBy("offset")
    log_revenue = log("revenue")
    log_growth = (log_revenue - lag(log_revenue).over(history_window)) / (
        col("offset") - lag("offset").over(history_window)
    )
    with_growth = statements.withColumn("growth", clamp(log_growth, -0.3, 0.3))
    care_share = median(
        collect_list(try_divide("care_costs", "revenue")).over(history_window)
    )
    features = {
        "care_share": clamp(care_share, 0.0, 1.5),
        "growth": avg("growth").over(history_window),
    }
    has_stopped = (
        F.max("offset").over(insurer_window) < col("offset") + _HORIZON_QUARTERS
    )
    examples = with_growth.withColumns(
        {**features, "label": has_stopped.cast("double")}
    )

    # Centring on the quarter's market mean removes seasonality and makes 0 a reasonable value to
    # impute for nulls. The means have one row per calendar quarter, so they are safe to broadcast.
    market_means = examples.groupBy("offset").agg(
        *(avg(n).alias(f"market_{n}") for n in features)
    )
    centred = (coalesce(col(n) - col(f"market_{n}"), lit(0.0)) for n in features)
    return examples.join(broadcast(market_means), "offset").select(
        "insurer", "offset", "label", array_to_vector(array(*centred)).alias("features")
    )


def _train_and_score(scoring_set: DataFrame, training_set: DataFrame) -> DataFrame:
    stop_rate = training_set.agg(avg("label")).first()[0]
    if stop_rate in (None, 0.0, 1.0):
        return scoring_set.withColumn("risk", lit(stop_rate or 0.0))
    model = stage_model(
        training_set.sparkSession, LogisticRegression(regParam=0.01).fit(training_set)
    )
    # Floating-point summation order varies between runs, so round to keep the score reproducible.
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(scoring_set).withColumn("risk", risk)
