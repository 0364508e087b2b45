"""Forecasting, clustering and scoring models built on insurer ledger and registry data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.plans import anomalies, deliveries, identity, mixes, stop_risk, trends
from balancete.queries.defaults import LAST_QUARTER, LAST_YEAR
from balancete.sources.dataset import Dataset


def claims_forecast(
    spark: SparkSession, folder: str, quarter: date = LAST_QUARTER
) -> DataFrame:
    """Forecast each insurer's claims for a quarter from historical level and seasonality."""
    return trends.forecast(Dataset(spark, folder).ledger, quarter)


def peer_insurers(spark: SparkSession, folder: str, year: int = LAST_YEAR) -> DataFrame:
    """Find each insurer's five nearest neighbors by account mix."""
    return mixes.find_peers(
        mixes.compute_account_mixes(Dataset(spark, folder).ledger, year)
    )


def insurer_segments(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Cluster insurers into six segments by account mix."""
    return mixes.cluster_insurers(
        mixes.compute_account_mixes(Dataset(spark, folder).ledger, year)
    )


def predict_modality(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Predict each insurer's modality from its account mix, even if the registry has none."""
    dataset = Dataset(spark, folder)
    return mixes.predict_modalities(
        mixes.compute_account_mixes(dataset.ledger, year), dataset.registry
    )


def filing_stop_risk(
    spark: SparkSession, folder: str, quarter: date = date(2023, 10, 1)
) -> DataFrame:
    """Return each insurer's risk of ceasing to file within a year, with the actual outcome."""
    return stop_risk.stop_risks(Dataset(spark, folder).ledger, quarter)


def resolve_insurer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored and incoming registry records into one golden record per company."""
    dataset = Dataset(spark, folder)
    incoming_records = deliveries.read_registry_records(dataset.registry_files)
    return identity.resolve_companies(dataset.registry, incoming_records)


def statement_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each quarterly statement for anomalies against the insurer's history and peers."""
    dataset = Dataset(spark, folder)
    return anomalies.score_statements(dataset.ledger, dataset.registry)
