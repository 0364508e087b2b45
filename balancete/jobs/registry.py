"""Load and update the registry table.

Staged ``updates`` have a unique arrival sequence number ``seq``, the target row's ``id``, a
``changed_at`` timestamp and any registry columns. Every job commits its result atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import StructType

from balancete.functions.columns import column
from balancete.functions.values import trimmed_key
from balancete.jobs.merging import merge_rows
from balancete.operators.lookup import LookupTable
from balancete.operators.merge import get_rows_to_insert, apply_patches, latest_patch
from balancete.operators.ordered import with_serial_ids
from balancete.operators.ranking import first_per_group
from balancete.plans.registry import FILE_ORDER, clean_records
from balancete.schema import REGISTRY_COLUMNS
from balancete.scratch import stage, temporary_stages
from balancete.sources.delimited import DELIMITER, DelimitedFiles, to_column_name
from balancete.sources.folders import list_files
from balancete.sources.tables import Table


@temporary_stages()
def append_numbered(
    rows: DataFrame, registry: Table, order: Sequence[str]
) -> DataFrame:
    """Append rows with sequential ids assigned by ``order``, starting after the max stored id."""
    rows_with_ids = with_serial_ids(rows.drop("id"), order, after=_get_max_id(registry))
    registry.append(rows_with_ids.select("id", *map(column, rows.drop("id").columns)))
    return registry.read()


@temporary_stages()
def append_updates(updates: DataFrame, registry: Table) -> DataFrame:
    """Append updates as new rows in arrival order, skipping any whose ``seq`` is already stored."""
    if "seq" in registry.schema.names:
        updates = stage(updates.join(registry.read().select("seq"), "seq", "left_anti"))
    return append_numbered(updates, registry, ["seq"])


def _to_missing_key_rejects(
    missing_key_rows: DataFrame, header_names: Sequence[str]
) -> DataFrame:
    raw_record = struct(*(column(to_column_name(name)) for name in header_names))
    return missing_key_rows.select(
        "source_file",
        "member",
        "row_no",
        lit("missing_key").alias("reason"),
        lit("the record has no registration number").alias("detail"),
        to_json(raw_record).alias("raw"),
        "origin.modified_at",
        lit(0).alias("piece"),
    )


def _get_max_id(registry: Table) -> int:
    return (
        (registry.read().agg(F.max("id")).first()[0] or 0) if registry.has_files else 0
    )
