"""Exact percentiles of large groups, computed from a histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def discrete_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, **percentiles: int
) -> DataFrame:
    """Return each group's ``count`` and the requested discrete (nearest-rank) percentiles.

    A task processes one row per distinct value in a group, regardless of the group's size, so
    ``value`` should have low cardinality, such as days or rounded numbers. Nulls are ignored.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value.alias("_value"))
        .agg(count("*").alias("_n"))
        .dropna(subset="_value")
        .withColumn("_so_far", F.sum("_n").over(group_window.orderBy("_value")))
        .withColumn("count", F.sum("_n").over(group_window))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("_so_far") * 100 >= col("count") * percent, col("_value"))
        )

    agg_exprs = (
        compute_percentile(percent).alias(name) for name, percent in percentiles.items()
    )
    return histogram.groupBy(*keys, "count").agg(*agg_exprs)
