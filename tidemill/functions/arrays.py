"""Summary statistics for non-empty numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of(values: Column) -> Column:
    return F.size(values).cast("bigint")


def sum_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean_of(values: Column) -> Column:
    return sum_of(values) / F.size(values)


def p95_of(values: Column) -> Column:
    """Return the exact 95th percentile, using linear interpolation."""
    sorted_values = F.sort_array(values)
    position = (F.size(values) - 1) * F.lit(0.95)
    lower_index = F.floor(position)
    upper_index = F.ceil(position)
    lower, upper = (
        F.get(sorted_values, index.cast("int")) for index in (lower_index, upper_index)
    )
    return F.when(lower == upper, lower).otherwise(
        (upper_index - position) * lower + (position - lower_index) * upper
    )
