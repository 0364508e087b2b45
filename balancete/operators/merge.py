"""Merge a batch of changes into existing rows by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, max_by, struct, when

from balancete.functions.columns import column
from balancete.operators.ranking import SortOrder, first_per_group


def get_rows_to_insert(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row for each new key, as ``INSERT ... ON CONFLICT DO NOTHING`` would add."""
    return first_per_group(batch, keys, order).join(
        target.select(*keys), list(keys), "left_anti"
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted, like ``INSERT ... ON CONFLICT DO UPDATE``.

    Expects at most one change per key. A change overwrites every column it has, even with null.
    Other columns keep their values, and columns found only in ``changes`` are added. If
    ``version_cols`` is given, changes older than the target row are ignored; nulls sort first.
    """
    update_cols = [name for name in changes.columns if name not in keys]
    change_structs = changes.select(
        *keys, struct(*map(column, update_cols)).alias("_change")
    )
    change = col("_change")
    should_apply = change.isNotNull()
    if version_cols and set(version_cols) <= set(target.columns):
        should_apply &= struct(
            *(change[name].alias(name) for name in version_cols)
        ) >= struct(*version_cols)
    patches = {name: when(should_apply, array(change[name])) for name in update_cols}
    return apply_patches(target.join(change_structs, list(keys), "full"), patches).drop(
        "_change"
    )


def latest_patch(value: Column, is_supplied: Column, order: Sequence[str]) -> Column:
    """Aggregate the latest supplied value into a patch; see ``apply_patches``."""
    return max_by(array(value), when(is_supplied, struct(*order)))


def apply_patches(df: DataFrame, patches: Mapping[str, Column]) -> DataFrame:
    """Overwrite each column where its patch is non-null, adding any missing columns.

    A patch is a single-element array, which distinguishes "set to null" from "leave unchanged".
    """
    column_types = {field.name: field.dataType for field in df.schema}

    def patch_column(name: str, patch: Column) -> Column:
        if name not in column_types:
            return patch[0]
        return when(patch.isNotNull(), patch[0].cast(column_types[name])).otherwise(
            column(name)
        )

    return df.withColumns(
        {name: patch_column(name, patch) for name, patch in patches.items()}
    )
