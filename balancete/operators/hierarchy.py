"""Hierarchies in which a code's ancestors are its prefixes, as in a chart of accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    get,
    least,
    left,
    lit,
    nullif,
    sequence,
    sort_array,
    stack,
)

from balancete.operators.lookup import LookupTable
from balancete.operators.ranking import first_per_group
from balancete.scratch import stage


def explode_prefixes(
    df: DataFrame, code_col: str, prefix_col: str, max_length: int | None = None
) -> DataFrame:
    """Explode each row into one row per prefix of its non-empty code, including the full code."""
    length = (
        F.length(code_col)
        if max_length is None
        else least(F.length(code_col), lit(max_length))
    )
    exploded = df.withColumn("_length", explode(sequence(lit(1), length)))
    return exploded.withColumn(prefix_col, left(code_col, "_length")).drop("_length")


def find_ancestors(codes: DataFrame, code_col: str) -> DataFrame:
    """Return each distinct code with its ``ancestors``: other codes that prefix it, longest first."""
    code_lookup = LookupTable(
        codes.select(col(code_col).alias("_prefix")).distinct(), "_prefix"
    )
    # Each code also matches itself, so codes without ancestors are not dropped by the join.
    matches = code_lookup.attach(
        explode_prefixes(code_lookup.table.toDF(code_col), code_col, "_prefix"),
        "left_semi",
    )
    ancestors = collect_list(nullif("_prefix", code_col))
    return matches.groupBy(code_col).agg(
        sort_array(ancestors, asc=False).alias("ancestors")
    )


class CodeTree:
    """Hierarchy of all codes in use. Each scope, such as a single statement, uses a subset.

    The tree is computed once, so rows join only to actual ancestors rather than to every prefix.
    All operations are keyed by both scope and code, which spreads a large scope across many tasks.
    """

    def __init__(self, codes: DataFrame, code_col: str):
        self.code = code_col
        self._ancestry = LookupTable(find_ancestors(codes, code_col), code_col)

    def inner_codes(self, df: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
        """Return the distinct non-leaf codes per scope: those that prefix a longer code in it."""
        with_ancestors = self._ancestry.attach(df.select(*scope_cols, self.code))
        return with_ancestors.select(
            *scope_cols, explode("ancestors").alias(self.code)
        ).distinct()

    def child_totals(
        self, df: DataFrame, scope_cols: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return each parent row with ``n_children`` and the ``children_total`` of ``value_col``.

        Codes must be unique within a scope and values must be non-null. A row's parent is its
        nearest ancestor that has a row in the same scope.
        """
        code_col = self.code
        keys = [*scope_cols, self.code]
        total_cols = ("n_children", "children_total")

        def aggregate_totals(contributions: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in total_cols)
            return contributions.groupBy(*keys).agg(
                F.max(value_col).alias(value_col), *sums
            )

        # Emit each row twice: under its own code and under its nearest ancestor in the tree.
        self_row = (code_col, value_col, lit(0), lit(None))
        parent_row = (get("ancestors", 0), lit(None), lit(1), value_col)
        stacked = stack(lit(2), *self_row, *parent_row).alias(
            code_col, value_col, *total_cols
        )
        contributions = self._ancestry.attach(df.select(*keys, value_col)).select(
            *scope_cols, stacked
        )
        nodes = stage(aggregate_totals(contributions.dropna(subset=code_col)))
        existing = nodes.where(col(value_col).isNotNull())

        # If that ancestor is missing from the scope, roll its totals up to the nearest existing one.
        missing = self._ancestry.attach(
            nodes.where(col(value_col).isNull()).drop(value_col)
        )
        candidates = missing.withColumnRenamed(code_col, "_from").withColumn(
            code_col, explode("ancestors")
        )
        matched = LookupTable(candidates.drop("ancestors"), *keys).attach(
            existing.drop(*total_cols), "inner"
        )
        rolled_up = first_per_group(
            matched, [*scope_cols, "_from"], [desc(code_col)]
        ).drop("_from")
        return aggregate_totals(
            existing.where(col("n_children") > 0).unionByName(rolled_up)
        )
