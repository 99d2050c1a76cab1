"""Streaming rollups of gauge metrics over tumbling or sliding windows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.arrays import count_of, mean_of, p95_of, sum_of
from tidemill.functions.clock import window_index
from tidemill.monitoring.series import LABELS, collect_window_values
from tidemill.operators.spreading import GROUP_HASH_COLUMN
from tidemill.sources.tables import Table
from tidemill.streaming.feeds import (
    SAMPLE_LATENESS,
    append_to,
    punctual_samples,
    with_watermark,
)

# Maps each statistic to (aligner applied per series and window, reducer applied across the series in a group).
STATISTICS = {
    "series_count": (count_of, "count"),
    "samples": (count_of, "sum"),
    "total": (sum_of, "sum"),
    "min_mean": (mean_of, "min"),
    "mean_value": (mean_of, "avg"),
    "max_value": (F.array_max, "max"),
    "mean_p95": (p95_of, "avg"),
}


def start_streaming_rollup(
    samples: DataFrame,
    series_filter: Column,
    statistics: Sequence[str],
    target: Table,
    checkpoint: str,
    window_seconds: int,
    slide_seconds: int | None = None,
    group_by: Sequence[str] = ("metric", "deployment", "component"),
    allowed_lateness: int = SAMPLE_LATENESS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate the series matching ``series_filter`` by group and window, appending ``statistics`` once final.

    The state store holds one row per series and *pane*, whose length is the greatest common divisor of the window and
    slide durations. Panes are merged into sliding windows, then series are aggregated into groups. Each aggregation
    evicts its state as the watermark advances.
    """
    slide_seconds = slide_seconds or window_seconds
    pane_seconds = math.gcd(window_seconds, slide_seconds)
    on_time_df = punctual_samples(samples, series_filter, allowed_lateness).transform(
        with_watermark, "ts", allowed_lateness
    )
    # Put a hash before the labels in the grouping key to avoid most string comparisons when sorting.
    hashed_df = on_time_df.withColumn(
        GROUP_HASH_COLUMN, F.xxhash64(window_index(F.col("ts"), pane_seconds), *LABELS)
    )
    aligned_df = collect_window_values(
        hashed_df.groupBy(
            GROUP_HASH_COLUMN, F.window("ts", f"{pane_seconds} seconds"), *LABELS
        )
    )
    if slide_seconds != window_seconds:
        sliding_df = aligned_df.select(
            F.window("window", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
            *LABELS,
            "values",
        )
        grouped = sliding_df.groupBy(
            F.xxhash64("window", *LABELS).alias(GROUP_HASH_COLUMN), "window", *LABELS
        )
        aligned_df = grouped.agg(
            F.sort_array(F.flatten(F.collect_list("values"))).alias("values")
        )
    reduced_df = (
        aligned_df.withColumns(
            {name: STATISTICS[name][0](F.col("values")) for name in statistics}
        )
        .groupBy("window", *group_by)
        .agg(
            *[
                F.call_function(STATISTICS[name][1], name).alias(name)
                for name in statistics
            ]
        )
    )
    rollup_df = reduced_df.select(
        *group_by, F.col("window.start").alias("window_start"), *statistics
    )
    return append_to(rollup_df, target, checkpoint, trigger_interval)
