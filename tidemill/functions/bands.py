"""Threshold-based colour bands for dashboard values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_for_comparison(value: Column) -> Column:
    """Round ``value`` to nine decimals so that floating-point summation order cannot affect a threshold comparison."""
    return F.round(value, 9)


def label_by_threshold(value: Column, thresholds: Mapping[float, str]) -> Column:
    """Return the label of the highest threshold that ``value`` meets or exceeds, or null if there is none."""
    label = F.lit(None).cast("string")
    for threshold in sorted(thresholds):
        label = F.when(
            round_for_comparison(value) >= threshold, thresholds[threshold]
        ).otherwise(label)
    return label
