"""Forward fill and as-of joins that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, floor_div


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` among the preceding rows of the same key.

    ``order_by`` lists non-null sort expressions from coarse to fine, such as an hour and then a timestamp. All but the
    last also partition each key into blocks that are sorted independently. Each block gets one seed row holding the
    last value from the preceding blocks. The seed values are computed recursively from one row per block.
    """
    levels = [
        expr if isinstance(expr, str) else f"_level_{depth}"
        for depth, expr in enumerate(order_by)
    ]
    temp_cols = {
        level: expr
        for level, expr in zip(levels, order_by)
        if not isinstance(expr, str)
    } | {"_value": value}
    return (
        _forward_fill_levels(df.withColumns(temp_cols), keys, levels)
        .withColumnRenamed("_carried", output_col)
        .drop(*temp_cols)
    )


def _forward_fill_levels(
    df: DataFrame, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    *block_cols, sort_col = levels
    if block_cols:
        last_value = F.max_by(
            "_value", F.when(F.col("_value").isNotNull(), F.col(sort_col))
        ).alias("_value")
        filled_blocks = _forward_fill_levels(
            df.groupBy(*keys, *block_cols).agg(last_value), keys, block_cols
        )
        # Seed rows have a null sort column, so each sorts first in its block.
        seeds = filled_blocks.select(
            *keys, *block_cols, F.col("_carried").alias("_value")
        )
        df = df.unionByName(seeds, allowMissingColumns=True)
    preceding = (
        Window.partitionBy(*reversed(block_cols), *keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled = df.withColumn(
        "_carried", F.last("_value", ignorenulls=True).over(preceding)
    )
    return filled.filter(F.col(sort_col).isNotNull())


def id_block_order(unique_id: Column) -> list[Column]:
    """Return sort expressions for a unique 64-bit ID that cap each block at 2**24 rows for any ID distribution."""
    return [F.shiftright(unique_id, 40), F.shiftright(unique_id, 17), unique_id]


def asof_join_next(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    output_col: str,
) -> DataFrame:
    """As-of join: add ``output_col``, the earliest ``event_time`` of the same key strictly after ``probe_time``."""
    event_times = (
        events.filter(F.col(event_time).isNotNull())
        .select(*keys, F.col(event_time).alias("_event"))
        .distinct()
    )
    merged = probes.unionByName(event_times, allowMissingColumns=True)
    is_event = F.col("_event").isNotNull()
    time_desc = -F.unix_micros(F.coalesce("_event", probe_time))
    # In descending time order, a probe sorts before an event with the same timestamp, which excludes exact matches.
    order_by = [
        floor_div(time_desc, SECONDS_PER_HOUR * MICROS_PER_SECOND),
        time_desc * 2 + is_event.cast("int"),
    ]
    return (
        forward_fill(merged, keys, order_by, F.col("_event"), output_col)
        .filter(~is_event)
        .drop("_event")
    )
