"""Select the top N rows per group.

Spark applies these limits within each input task before the shuffle, so even a skewed group with
a third of all rows shuffles no more than a small one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")
