"""Queries that maintain, repair and export the insurer registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from balancete.jobs import registry as registry_jobs
from balancete.plans import identity, registry
from balancete.schema import REGISTRY_COLUMNS
from balancete.scratch import new_scratch_path
from balancete.sources.dataset import Dataset
from balancete.sources.sql_store import SqlTable, get_jdbc_url, generate_unique_name
from balancete.sources.tables import overwrite_table

# Insurer identification and contact columns.
CONTACT_COLUMNS = (
    "id",
    "registro_ans",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "uf",
    "telefone",
    "site",
)


def append_with_serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append all staged updates with serial ids, in two batches ordered by ``seq``."""
    dataset = Dataset(spark, folder)
    table = dataset.working_copy("insurer_registry")
    for batch in _split_updates_in_half(dataset.updates):
        updated_registry = registry_jobs.append_updates(batch, table)
    return updated_registry.dropna(subset="seq").select(
        "id", "seq", "registro_ans", "razao_social"
    )


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of each insurer's names and state (``uf``)."""
    dataset = Dataset(spark, folder)
    return overwrite_table(
        registry.build_version_history(dataset.updates),
        dataset.target("registry_history"),
    )


def repair_registry_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Repair identifiers corrupted by a loader that parsed them as numbers."""
    return registry.repair_identifiers(Dataset(spark, folder).registry)


def invalid_tax_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry rows whose tax number is missing, malformed or has invalid check digits."""
    return registry.find_invalid_tax_numbers(Dataset(spark, folder).registry)


def similar_insurer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match legal names and return all candidate duplicate pairs."""
    return identity.find_similar_names(Dataset(spark, folder).registry)


def insurer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group registry rows connected by a shared registration number, tax number or email."""
    return identity.find_business_groups(Dataset(spark, folder).registry)


def _split_updates_in_half(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into earlier and later batches at the approximate median ``seq``."""
    (median_seq,) = updates.agg(percentile_approx("seq", 0.5)).first()
    return updates.where(col("seq") <= median_seq), updates.where(
        col("seq") > median_seq
    )
