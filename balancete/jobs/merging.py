"""Upsert changed rows into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from balancete.operators.lookup import LookupTable
from balancete.operators.merge import upsert
from balancete.scratch import temporary_stages
from balancete.sources.tables import Table


@temporary_stages()
def merge_rows(
    changes: DataFrame, table: Table, keys: Sequence[str], recency: Sequence[str] = ()
) -> None:
    """Upsert ``changes`` into a table, rewriting only the files that contain a changed key.

    The merge is idempotent, so a batch can safely be retried.
    """
    if not table.has_files:
        table.append(changes)
        return
    changes_lookup = LookupTable(changes, *keys)
    table.rewrite(
        changes_lookup,
        lambda stored: upsert(stored, changes_lookup.table, keys, recency),
    )
