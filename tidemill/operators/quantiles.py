"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.frames import null_safe_join
from tidemill.scratch import IntermediateResults

# A group is sorted in a single task only once it has at most this many distinct values.
MAX_SORTABLE_VALUES = 100_000
NUM_BINS = 4_096


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Return one row per key and distinct ``value``, with its frequency as ``weight``."""
    total = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*keys, value.alias("value")).agg(total.alias("weight"))


def exact_median(
    counts: DataFrame,
    keys: Sequence[str],
    output_col: str,
    scratch: IntermediateResults,
    max_distinct: int = MAX_SORTABLE_VALUES,
) -> DataFrame:
    """Compute the exact median per key from a materialized :func:`histogram` of finite values.

    For an even count, the median is the mean of the two middle values. Spark's built-in median collects a group's
    values in one task's memory. Instead, while a group has too many distinct values, its range is split into bins and
    values outside the median bin are clamped to that bin's edges. This preserves the median and shrinks the range by
    a factor of a few thousand per pass.
    """
    while True:
        ranges = counts.groupBy(*keys).agg(
            F.count("*").alias("values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        large_groups = ranges.filter(F.col("values") > max(max_distinct, 2))
        if large_groups.isEmpty():
            break
        counts = scratch.store(
            _narrow_histogram(counts, keys, scratch.store(large_groups), scratch)
        )
    median_bins = _find_median_bins(
        counts.withColumns({"low": F.col("value"), "high": F.col("value")}), keys
    )
    lower, upper = F.min("value"), F.max("value")
    return median_bins.groupBy(*keys).agg(
        F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2).alias(output_col)
    )


def _find_median_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the one or two bins per key that contain its middle values."""
    ascending = Window.partitionBy(*keys).orderBy("low")
    cumulative = F.sum("weight").over(
        ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("weight").over(
        ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_bin = (2 * cumulative >= total) & (
        2 * (cumulative - F.col("weight")) <= total
    )
    return bins.withColumn("central", is_median_bin).filter("central")


def _narrow_histogram(
    counts: DataFrame,
    keys: Sequence[str],
    ranges: DataFrame,
    scratch: IntermediateResults,
) -> DataFrame:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Halve before subtracting to avoid overflow. The maximum gets its own bin, so every pass makes progress.
    normalized = F.coalesce(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0)
    )
    bin_index = F.when(value == high, NUM_BINS + 1).otherwise(
        F.floor(normalized * NUM_BINS)
    )
    bins = (
        null_safe_join(counts, ranges, keys)
        .groupBy(*keys, bin_index)
        .agg(
            F.sum("weight").alias("weight"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    # With one median bin these are its edges; with two they are the two middle values themselves.
    inner_edges = (F.min("high"), F.max("low"))
    bounds = (
        _find_median_bins(bins, keys)
        .groupBy(*keys)
        .agg(F.least(*inner_edges).alias("low"), F.greatest(*inner_edges).alias("high"))
    )
    clamped = F.least(F.greatest(value, low), high)
    return histogram(
        null_safe_join(counts, scratch.store(bounds), keys, "left"),
        keys,
        clamped,
        F.col("weight"),
    )
