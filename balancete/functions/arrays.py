"""Statistics over small arrays, such as an insurer's quarterly values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, size, sort_array, sqrt, transform

from balancete.functions.columns import bind


def twice_median(values: Column) -> Column:
    """Sum the two middle values, which is exact for decimals. Return null for an empty array."""

    def sum_middle_values(sorted_values: Column) -> Column:
        lower, upper = ((size(sorted_values) - offset) / 2 for offset in (1, 0))
        return get(sorted_values, lower.cast("int")) + get(
            sorted_values, upper.cast("int")
        )

    return bind(sort_array(values), sum_middle_values)


def median(values: Column) -> Column:
    return twice_median(values).cast("double") / 2


def squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def l2_normalize(vector: Column) -> Column:
    """Scale a nonzero vector to unit L2 norm."""

    def normalize(values: Column) -> Column:
        norm = sqrt(squared_norm(values))
        return bind(norm, lambda divisor: transform(values, lambda x: x / divisor))

    return bind(vector, normalize)
