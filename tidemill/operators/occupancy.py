"""Counts of concurrent intervals over time, such as the number of tasks in a queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.clock import MICROS_PER_SECOND, floor_div


def compute_occupancy(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, window_seconds: int
) -> DataFrame:
    """Compute the time-weighted ``mean`` and the ``peak`` count of half-open intervals per key and non-empty window.

    Starts and ends are netted per timestamp and cumulatively summed within each window. Each window's opening count
    is then derived from one row per window, so intervals and keys never need to be compared pairwise.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    deltas = (
        intervals.filter(F.col(start) < F.col(end))
        .select(
            *keys,
            F.posexplode(F.array(F.unix_micros(start), F.unix_micros(end))).alias(
                "leaves", "at"
            ),
        )
        .groupBy(
            floor_div(F.col("at"), window_micros).alias("cell"),
            F.pmod("at", F.lit(window_micros)).alias("offset"),
            *keys,
        )
        .agg(F.sum(1 - 2 * F.col("leaves")).alias("move"))
    )
    window_stats = (
        deltas.withColumn(
            "rise",
            F.sum("move").over(Window.partitionBy("cell", *keys).orderBy("offset")),
        )
        .groupBy("cell", *keys)
        .agg(
            F.sum("move").alias("net"),
            F.sum(F.col("move") * (1 - F.col("offset") / window_micros)).alias(
                "mean_rise"
            ),
            F.greatest(F.max("rise"), F.when(F.min("offset") > 0, 0)).alias(
                "peak_rise"
            ),
        )
    )
    by_time = Window.partitionBy(*keys).orderBy("cell")
    cumulative = window_stats.withColumns(
        {"closing": F.sum("net").over(by_time), "next": F.lead("cell").over(by_time)}
    )
    # Forward-fill each window's closing count through subsequent windows with no starts or ends.
    last_window = F.when(F.col("closing") > 0, F.col("next") - 1).otherwise(
        F.col("cell")
    )
    is_gap = F.col("number") > F.col("cell")
    opening = F.col("closing") - F.col("net")
    windows = cumulative.withColumn(
        "number", F.explode(F.sequence("cell", last_window))
    ).select(
        *keys,
        F.timestamp_seconds(F.col("number") * window_seconds).alias("window_start"),
        F.when(is_gap, F.col("closing"))
        .otherwise(opening + F.col("mean_rise"))
        .alias("mean"),
        F.when(is_gap, F.col("closing"))
        .otherwise(opening + F.col("peak_rise"))
        .alias("peak"),
    )
    return windows.filter(F.col("peak") > 0)
