"""Running sums, row numbers and lag/lead for groups too large for a single task.

A standard window sorts each group in one task, and an unpartitioned window sorts the whole table
in one task. This module range-partitions the rows into slices instead. Each slice is processed
independently and then adjusted with a single value carried over from the preceding slices.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from balancete.scratch import stage

_SLICE_COL = "_slice"
_SUMMARY_COL = "_summary"
_CARRY_COL = "_carried"


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and ordered ascending by the ``order`` columns.

    Keys must be non-null, and the ``order`` values must be unique within each group.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], keys: Sequence[str]
    ) -> OrderedRows:
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COL, spark_partition_id()
        )
        # Range boundaries are sampled, so stage the result to give later steps the same slices.
        return cls(stage(partitioned), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows and stage the result to avoid recomputing earlier steps."""
        return replace(self, sliced=stage(self.sliced.where(condition)))

    def with_running_sums(self, **values: Column) -> OrderedRows:
        """Add an inclusive running sum column per keyword argument. Values must be non-null."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summary = struct(*(F.sum(value).alias(name) for name, value in values.items()))
        carry = struct(
            *(
                F.sum(col(_SUMMARY_COL)[name]).over(preceding_slices).alias(name)
                for name in values
            )
        )
        has_previous_slice = lag(_SLICE_COL).over(self._across_slices()).isNotNull()
        sums = {
            name: F.sum(value).over(running_window)
            + coalesce(col(_CARRY_COL)[name], lit(0))
            for name, value in values.items()
        }
        return self._with_carry(summary, when(has_previous_slice, carry), sums)

    def with_previous(self, name: str, value: Column) -> OrderedRows:
        """Add the previous row's value (lag), or null for the first row of a group."""
        last_in_slice = max_by(value, struct(*self.order))
        carry = lag(_SUMMARY_COL).over(self._across_slices())
        return self._with_neighbour(name, lag(array(value)), last_in_slice, carry)

    def with_next(self, name: str, value: Column) -> OrderedRows:
        """Add the next row's value (lead), or null for the last row of a group."""
        first_in_slice = min_by(value, struct(*self.order))
        carry = lead(_SUMMARY_COL).over(self._across_slices())
        return self._with_neighbour(name, lead(array(value)), first_in_slice, carry)

    def _with_neighbour(
        self, name: str, wrapped_value: Column, summary: Column, carry: Column
    ) -> OrderedRows:
        # The value is wrapped in an array to distinguish a null value from a slice boundary.
        neighbour = coalesce(
            wrapped_value.over(self._within_slice()), array(_CARRY_COL)
        )[0]
        return self._with_carry(summary, carry, {name: neighbour})

    def _with_carry(
        self, summary: Column, carry: Column, columns: dict[str, Column]
    ) -> OrderedRows:
        join_keys = [_SLICE_COL, *self.keys]
        summaries = self.sliced.groupBy(*join_keys).agg(summary.alias(_SUMMARY_COL))
        carries = summaries.select(*join_keys, carry.alias(_CARRY_COL))
        # Only one group can span a slice boundary, so this broadcasts at most one row per slice.
        boundary_carries = broadcast(carries.where(col(_CARRY_COL).isNotNull()))
        joined = self.sliced.join(boundary_carries, join_keys, "left").withColumns(
            columns
        )
        return replace(self, sliced=joined.drop(_CARRY_COL))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COL, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)


def with_serial_ids(
    df: DataFrame, order: Sequence[str], after: int = 0, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids in sort order, starting at ``after + 1``.

    Unlike a running sum, this needs no window and shuffles the rows only once.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # These ids are consecutive within a slice but have gaps between slices.
    raw_ids = {_SLICE_COL: spark_partition_id(), name: monotonically_increasing_id()}
    sliced = stage(partitioned.withColumns(raw_ids))

    # Only one row per slice is collected to the driver.
    slice_stats = sorted(
        sliced.groupBy(_SLICE_COL).agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][_SLICE_COL] + 1 if slice_stats else 0)
    next_id = after + 1
    for slice_id, first_raw_id, n_rows in slice_stats:
        offsets[slice_id] = next_id - first_raw_id
        next_id += n_rows
    return sliced.withColumn(
        name, col(name) + get_slice_value(offsets, col(_SLICE_COL))
    ).drop(_SLICE_COL)


def get_slice_value(values: Sequence[int], slice_id: Column) -> Column:
    """Look up ``values[slice_id]`` using one JSON literal, where ``F.lit`` would create thousands."""
    return from_json(lit(json.dumps(values)), "array<bigint>")[slice_id]
