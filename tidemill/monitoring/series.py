"""Select, clean, downsample and smooth individual time series."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.functions.arrays import count_of, mean_of, p95_of, sum_of
from tidemill.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    window_index,
    floor_div,
    add_seconds,
    window_start,
)
from tidemill.functions.values import column, constant_array, is_finite, regex_fullmatch
from tidemill.operators.frames import all_of, any_of
from tidemill.operators.spreading import GROUP_HASH_COLUMN, repartition_by_keys

LABELS = (
    "metric",
    "deployment",
    "environment",
    "instance",
    "component",
    "dag_id",
    "task_id",
)
_SERIES_KEY_COLUMN = "_series"


@dataclass(frozen=True)
class RegexMatcher:
    """A label matcher that requires the entire value to match a regular expression."""

    pattern: str


LabelMatcher = str | tuple[str, ...] | RegexMatcher


@dataclass(frozen=True)
class Selector:
    """Selects series by matching ``metric`` and other ``labels`` against a string, a tuple of strings or a regex."""

    metric: LabelMatcher
    labels: Mapping[str, LabelMatcher] = field(default_factory=dict)

    def matches(self) -> Column:
        def label_matches(label: str, matcher: LabelMatcher) -> Column:
            if isinstance(matcher, RegexMatcher):
                return regex_fullmatch(F.col(label), matcher.pattern)
            return (
                F.col(label) == matcher
                if isinstance(matcher, str)
                else F.col(label).isin(*matcher)
            )

        return all_of(
            label_matches(label, matcher)
            for label, matcher in {"metric": self.metric, **self.labels}.items()
        )


def matches_any(selectors: Iterable[Selector]) -> Column:
    """Check whether any of ``selectors`` matches. Selectors with only a metric name are merged into one ``isin``."""
    selector_list = list(selectors)
    metric_names = {
        sel.metric
        for sel in selector_list
        if isinstance(sel.metric, str) and not sel.labels
    }
    others = [
        sel
        for i, sel in enumerate(selector_list)
        if sel.metric not in metric_names and sel not in selector_list[:i]
    ]
    by_name = [Selector(tuple(sorted(metric_names)))] if metric_names else []
    return any_of(selector.matches() for selector in [*by_name, *others])


def metric_ends_with(*suffixes: str) -> Column:
    return any_of(F.col("metric").endswith(suffix) for suffix in suffixes)


def tag_matches(df: DataFrame, selectors: Mapping[int, Selector]) -> DataFrame:
    """Explode each row into one row per matching selector, with the selector's index in ``_which``.

    This lets any number of panels, conditions or rules share one scan and one set of shuffles.
    """
    matched_indices = F.array(
        *[F.when(selector.matches(), index) for index, selector in selectors.items()]
    )
    return df.withColumn("_which", F.explode(matched_indices)).filter(
        F.col("_which").isNotNull()
    )


def tagged_value(values: Sequence[Any]) -> Column:
    """Look up the element of ``values`` at the selector index assigned by :func:`tag_matches`."""
    if all(value == values[0] for value in values):
        return F.lit(values[0])
    return constant_array(values)[F.col("_which")]


def tagged_labels(
    groupings: Sequence[Sequence[str]], labels: Sequence[str] = LABELS
) -> list[Column]:
    """Return the ``labels`` columns for rows from :func:`tag_matches`, set to null where not in the row's grouping."""

    def mask_label(label: str) -> Column:
        in_grouping = [label in grouping for grouping in groupings]
        return (
            F.col(label)
            if all(in_grouping)
            else F.when(tagged_value(in_grouping), F.col(label)).alias(label)
        )

    return [mask_label(label) for label in labels]


def encode_labels(samples: DataFrame) -> DataFrame:
    """Encode the labels as a single series key, which is much cheaper to shuffle and sort than seven columns.

    Ambiguous values are escaped as ``%`` followed by their hex encoding, and null as a bare ``%``, so keys of distinct
    series never collide.
    """

    def escape(label: Column) -> Column:
        is_safe = F.is_valid_utf8(label) & ~label.contains("|") & ~label.startswith("%")
        return F.when(is_safe, label).otherwise(
            F.concat_ws("", F.lit("%"), F.hex(label))
        )

    return samples.withColumn(
        _SERIES_KEY_COLUMN,
        F.concat_ws("|", *[escape(F.col(label)) for label in LABELS]),
    ).drop(*LABELS)


def decode_labels(df: DataFrame) -> DataFrame:
    """Reverse :func:`encode_labels`, placing the label columns first."""

    def unescape(part: Column) -> Column:
        return F.when(~part.startswith("%"), part).when(
            part != "%", F.unhex(F.substr(part, F.lit(2))).cast("string")
        )

    # Extract the metric separately so the split can be pruned when the caller uses no other label.
    parts = [
        F.substring_index(_SERIES_KEY_COLUMN, "|", 1),
        *[F.col("_parts")[i] for i in range(1, len(LABELS))],
    ]
    label_cols = [unescape(part).alias(label) for part, label in zip(parts, LABELS)]
    other_cols = [column(name) for name in df.columns if name != _SERIES_KEY_COLUMN]
    return df.withColumn("_parts", F.split(_SERIES_KEY_COLUMN, r"\|")).select(
        *label_cols, *other_cols
    )


def _get_label_columns(samples: DataFrame) -> Sequence[str]:
    """Return the columns that identify a series: the encoded key if present, otherwise the individual labels."""
    return (_SERIES_KEY_COLUMN,) if _SERIES_KEY_COLUMN in samples.columns else LABELS


def filter_finite(samples: DataFrame) -> DataFrame:
    """Return the timestamp, value and labels of samples with a finite value."""
    # Shuffle data compresses better when the columns that vary within a series are adjacent.
    return samples.filter(is_finite(F.col("value"))).select(
        "ts", "value", *_get_label_columns(samples)
    )


def clean_samples(samples: DataFrame, ranges: Sequence[int] = ()) -> DataFrame:
    """Drop non-finite samples and deduplicate by series and timestamp, keeping the maximum value.

    If trailing ``ranges`` are given, the result stays partitioned by hour and each sample is replicated to the hours in
    which it leaves a range, so :func:`trailing_sums` can reuse the shuffle and sort.
    """
    hourly = _repartition_by_hour(filter_finite(samples), ranges)
    keys = ["hour", *_get_label_columns(samples)]
    if ranges:
        return keep_max_per_timestamp(hourly, *keys, "_block")
    return keep_max_per_timestamp(hourly, *keys).drop("hour", GROUP_HASH_COLUMN)


def _repartition_by_hour(samples: DataFrame, ranges: Sequence[int] = ()) -> DataFrame:
    """Repartition samples by ``hour`` and series.

    With trailing ``ranges``, also replicate each sample to every later hour in which it leaves one, and add ``_block``.
    """
    keys = ["hour", *_get_label_columns(samples)]
    if not ranges:
        return repartition_by_keys(
            samples.withColumn("hour", window_index(F.col("ts"), SECONDS_PER_HOUR)),
            *keys,
        )
    hours = F.array_distinct(
        F.array(*[_hour_after(seconds) for seconds in (0, *ranges)])
    )
    hourly = repartition_by_keys(samples.withColumn("hour", F.explode(hours)), *keys)
    return hourly.withColumn("_block", window_index(F.col("ts"), _block_length(ranges)))


def _hour_after(seconds: int) -> Column:
    return window_index(add_seconds(F.col("ts"), seconds), SECONDS_PER_HOUR)


def _block_length(ranges: Sequence[int]) -> int:
    return math.gcd(SECONDS_PER_HOUR, *ranges)


def keep_max_per_timestamp(samples: DataFrame, *keys: str) -> DataFrame:
    """Keep the maximum value per key and timestamp. ``samples`` must already be partitioned by ``keys``."""
    by_time = Window.partitionBy(GROUP_HASH_COLUMN, *keys).orderBy(
        "ts", F.desc("value")
    )
    is_duplicate = F.lag("value").over(by_time).isNotNull() & F.lag("ts").over(
        by_time
    ).eqNullSafe(F.col("ts"))
    return (
        samples.withColumn("_repeated", is_duplicate)
        .filter(~F.col("_repeated"))
        .drop("_repeated")
    )


def with_previous_value(samples: DataFrame) -> DataFrame:
    """Clean the samples and add the ``previous`` value in each series. The result is partitioned by ``hour`` and series.

    Each hour is sorted independently, with a seed row that carries over the last value from the preceding hours.
    """
    labels = _get_label_columns(samples)
    hourly = _repartition_by_hour(filter_finite(samples))
    keys = ["hour", *labels]
    last_per_hour = hourly.groupBy(GROUP_HASH_COLUMN, *keys).agg(
        F.max(F.struct("ts", "value")).alias("last")
    )
    last_value = F.when(F.col("hour").isNotNull(), F.col("last.value"))
    seed_value = F.lag(last_value).over(
        Window.partitionBy(GROUP_HASH_COLUMN, *labels).orderBy("hour")
    )
    seeds = repartition_by_keys(last_per_hour, *labels).select(
        *keys, seed_value.alias("value")
    )
    # Seed rows have a null ts, so they sort first in their hour. Both sides are co-partitioned, avoiding a reshuffle.
    seeded = keep_max_per_timestamp(
        hourly.unionByName(repartition_by_keys(seeds, *keys), allowMissingColumns=True),
        *keys,
    )
    previous = F.lag("value").over(
        Window.partitionBy(GROUP_HASH_COLUMN, *keys).orderBy("ts")
    )
    return seeded.withColumn("previous", previous).filter(F.col("ts").isNotNull())


def with_deltas(samples: DataFrame) -> DataFrame:
    """Clean the samples and add ``hour``, plus ``change`` and ``step`` relative to the previous sample in the series.

    ``change`` is the signed difference. ``step`` is the counter increase: a drop is treated as a counter reset, so the
    increase is the full new value. Both are 0 for the first sample of a series.
    """
    value = F.col("value")
    change = value - F.coalesce("previous", value)
    step = F.when(change < 0, value).otherwise(change)
    return (
        with_previous_value(samples)
        .withColumns({"change": change, "step": step})
        .drop("previous")
    )


def align_gauges(samples: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the count, mean, sum and interpolated 95th percentile per series and tumbling window."""
    windowed = filter_finite(samples).withColumn(
        "window_start", window_start(F.col("ts"), window_seconds)
    )
    keys = [*LABELS, "window_start"]
    values = F.col("values")
    return collect_window_values(
        repartition_by_keys(windowed, *keys).groupBy(GROUP_HASH_COLUMN, *keys)
    ).select(
        *keys,
        count_of(values).alias("samples"),
        mean_of(values).alias("mean_value"),
        sum_of(values).alias("sum_value"),
        p95_of(values).alias("p95_value"),
    )


def collect_window_values(grouped: GroupedData) -> DataFrame:
    """Collect finite samples grouped by series and window into a time-ordered ``values`` array.

    Duplicate timestamps keep the maximum value. Windows with only null values are dropped.
    """
    point = F.when(F.col("value").isNotNull(), F.struct("ts", "value"))
    points = F.col("_points")
    collected = grouped.agg(
        F.sort_array(F.collect_list(point), asc=False).alias("_points")
    ).filter(F.size(points) > 0)
    deduplicated = F.filter(
        points, lambda x, i: (i == 0) | ~x["ts"].eqNullSafe(F.get(points, i - 1)["ts"])
    )
    return collected.withColumn("values", F.reverse(deduplicated["value"])).drop(
        "_points"
    )


def align_counters(samples: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the increase, per-second rate and reset count per counter and tumbling window."""
    start = window_start(F.col("ts"), window_seconds).alias("window_start")
    # If the window evenly divides an hour, the aggregation can reuse the shuffle from with_deltas.
    partition_cols = (
        [GROUP_HASH_COLUMN] if SECONDS_PER_HOUR % window_seconds == 0 else []
    )
    aligned = (
        with_deltas(samples)
        .groupBy(*partition_cols, *LABELS, start)
        .agg(
            F.sum("step").alias("delta"),
            (F.sum("step") / window_seconds).alias("rate"),
            F.count_if(F.col("change") < 0).alias("resets"),
        )
    )
    return aligned.drop(GROUP_HASH_COLUMN)


def trailing_sums(
    samples: DataFrame, sums: Mapping[str, tuple[Column, int]], in_place: bool = False
) -> DataFrame:
    """Compute named rolling sums over ``(ts - seconds, ts]`` within each series, for every cleaned sample.

    Each series is split into time blocks whose length divides every range. A sample is assigned to the block where it
    enters the ranges and to the blocks where it leaves them. The sum at a timestamp combines the samples that entered
    earlier in its block, those that leave later in it, and the totals of the full blocks in between. The cost is thus
    independent of the number of samples in a range, and since nothing is subtracted, an old spike leaves no
    floating-point error behind.

    The block length also divides an hour, so a sample is shuffled once to each hour that needs it and only then
    exploded into blocks. Set ``in_place`` to skip that shuffle if :func:`clean_samples` was called with the same ranges.
    """
    ranges = sorted({seconds for _, seconds in sums.values()})
    if ranges[0] <= 0:
        raise ValueError("a range must be positive")
    block_seconds = _block_length(ranges)
    labels = _get_label_columns(samples)
    block_keys = [GROUP_HASH_COLUMN, "_hour", *labels, "_block"]
    is_entry_hour = F.col("_hour") == _hour_after(0)
    is_nonzero = any_of(F.col(name) != 0 for name in sums)
    amounts = (
        (samples if in_place else _repartition_by_hour(samples, ranges))
        .withColumn("_hour", F.col("hour"))
        .select(
            *block_keys,
            "ts",
            *[amount.alias(name) for name, (amount, _) in sums.items()],
        )
        .filter(is_entry_hour | is_nonzero)
    )

    lookback_blocks = {
        name: seconds // block_seconds - 1
        for name, (_, seconds) in sums.items()
        if seconds > block_seconds
    }
    if lookback_blocks:
        by_block = Window.partitionBy(GROUP_HASH_COLUMN, *labels).orderBy("_block")
        lookback_sums = [
            F.sum(name).over(by_block.rangeBetween(-n, -1)).alias(name)
            for name, n in lookback_blocks.items()
        ]
        block_totals = (
            amounts.groupBy(*block_keys)
            .agg(
                F.every(is_entry_hour).alias("_entering"),
                *[F.sum(name).alias(name) for name in lookback_blocks],
            )
            .filter("_entering")
            .select("_hour", "_block", *labels, *lookback_blocks)
        )
        seeds = repartition_by_keys(block_totals, *labels).select(
            "_hour", "_block", *labels, *lookback_sums
        )
        # Seed rows have a null ts, so they sort first in their block. Both sides are co-partitioned, avoiding a reshuffle.
        amounts = amounts.unionByName(
            repartition_by_keys(seeds, "_hour", *labels), allowMissingColumns=True
        )

    running_sums = {
        f"_entered_{name}": _running_sum(
            F.col(name), Window.partitionBy(*block_keys), "ts"
        )
        for name in sums
    }
    offsets_in_hour = [
        F.when(F.col("_hour") == _hour_after(seconds), seconds)
        for seconds in (0, *ranges)
    ]
    events = (
        amounts.withColumns(running_sums)
        .withColumn("_after", F.explode(F.array(*offsets_in_hour)))
        .filter((F.col("_after") == 0) | ((F.col("_after") > 0) & is_nonzero))
        .withColumn("_at", F.unix_micros(add_seconds(F.col("ts"), F.col("_after"))))
        .withColumn(
            "_block", floor_div(F.col("_at"), block_seconds * MICROS_PER_SECOND)
        )
    )

    def sum_over_range(name: str, seconds: int) -> Column:
        leaving = F.when(F.col("_after") == seconds, F.col(name))
        block_window = Window.partitionBy(GROUP_HASH_COLUMN, "_block", *labels)
        return sum_in_block(
            F.col(f"_entered_{name}"), leaving, block_window, "_at", running=True
        ).alias(name)

    sum_cols = [sum_over_range(name, seconds) for name, (_, seconds) in sums.items()]
    summed = events.select(
        "_after", *labels, F.timestamp_micros("_at").alias("ts"), *sum_cols
    )
    return summed.filter(F.col("_after") == 0).drop("_after")


def sum_in_block(
    entering: Column,
    leaving: Column,
    block_window: WindowSpec,
    time_col: str,
    running: bool = False,
) -> Column:
    """Within a block, sum ``entering`` up to and including each row's time, plus ``leaving`` strictly after it.

    Set ``running`` if ``entering`` is already a running sum.
    """
    entered = entering if running else _running_sum(entering, block_window, time_col)
    remaining = F.sum(leaving).over(
        block_window.orderBy(F.desc(time_col)).rangeBetween(
            Window.unboundedPreceding, -1
        )
    )
    return F.coalesce(entered, F.lit(0)) + F.coalesce(remaining, F.lit(0))


def _running_sum(amount: Column, block_window: WindowSpec, time_col: str) -> Column:
    return F.sum(amount).over(
        block_window.orderBy(time_col).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )


def trailing_mean(samples: DataFrame, seconds: int) -> DataFrame:
    """Compute the rolling count and mean of the series over the last ``seconds`` at each sample."""
    sums = {"samples": (F.lit(1), seconds), "total": (F.col("value"), seconds)}
    summed = trailing_sums(
        clean_samples(encode_labels(samples), [seconds]), sums, in_place=True
    )
    return (
        decode_labels(summed)
        .withColumn("average", F.col("total") / F.col("samples"))
        .drop("total")
    )


def trailing_increases(samples: DataFrame, ranges: Mapping[str, int]) -> DataFrame:
    """Compute the counter increase over each named range (in seconds) at each sample, without extrapolation."""
    sums = {name: (F.col("step"), seconds) for name, seconds in ranges.items()}
    return decode_labels(trailing_sums(with_deltas(encode_labels(samples)), sums))
