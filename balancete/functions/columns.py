"""Helpers for referencing columns and evaluating expensive expressions only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, stack, transform


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def with_computed_columns(df: DataFrame, **values: Column) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of downstream use.

    With ``withColumn``, the optimizer inlines the expression into every filter on the new column,
    so a parser runs two or three times per row. A generator acts as an optimization barrier.
    """
    passthrough_cols = [column(name) for name in df.columns if name not in values]
    return df.select(*passthrough_cols, stack(lit(1), *values.values()).alias(*values))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]
