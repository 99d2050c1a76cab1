"""Exact and approximate fleet-wide statistics over metric samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.bands import round_for_comparison
from tidemill.functions.clock import to_utc
from tidemill.functions.values import is_finite
from tidemill.monitoring.series import (
    LABELS,
    clean_samples,
    encode_labels,
    decode_labels,
)
from tidemill.operators.frames import null_safe_join
from tidemill.operators.quantiles import exact_median, histogram
from tidemill.scratch import IntermediateResults, materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_metrics(samples: DataFrame) -> DataFrame:
    """Compute the exact count, mean, median, min, max and sample standard deviation of each metric.

    Samples are scanned once to build a histogram of distinct values, from which all statistics are derived.
    """
    with IntermediateResults(samples.sparkSession) as intermediates:
        counts = intermediates.store(
            histogram(
                decode_labels(clean_samples(encode_labels(samples))),
                ["metric"],
                F.col("value"),
            )
        )
        value, weight = F.col("value"), F.col("weight")
        stats = counts.groupBy("metric").agg(
            F.sum(weight).alias("samples"),
            (F.sum(value * weight) / F.sum(weight)).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        stats = intermediates.store(stats)
        variance = F.try_divide(
            F.sum(weight * (value - F.col("mean_value")) ** 2), F.sum(weight) - 1
        )
        std_dev = F.sqrt(F.coalesce(variance, F.lit(0))).alias("std_dev")
        std_devs = counts.join(stats, "metric").groupBy("metric").agg(std_dev)
        joined = stats.join(std_devs, "metric").join(
            exact_median(counts, ["metric"], "median_value", intermediates), "metric"
        )
        columns = (
            "metric",
            "samples",
            "mean_value",
            "median_value",
            "min_value",
            "max_value",
            "std_dev",
        )
        return materialize(joined.select(*columns))


def daily_percentiles(
    samples: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 5_000
) -> DataFrame:
    """Estimate percentiles of all finite samples per metric and UTC day, with a rank error of ``1 / accuracy``."""
    aggregated = (
        samples.filter(is_finite(F.col("value")))
        .groupBy("metric", F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("samples"),
            F.percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("found"),
        )
    )
    percentile_cols = {
        f"p{percentile}": F.col("found")[i] for i, percentile in enumerate(percentiles)
    }
    return aggregated.withColumns(percentile_cols).drop("found")


def estimate_cardinality(samples: DataFrame) -> DataFrame:
    """Estimate distinct series and pods per environment, per UTC day and overall (by merging the daily HLL sketches)."""

    def build_hll_sketch(*labels: str) -> Column:
        # xxhash64 skips nulls, so also hash a null indicator for each label.
        return F.hll_sketch_agg(
            F.xxhash64(*labels, *[F.isnull(label) for label in labels]), _SKETCH_BITS
        )

    daily = samples.groupBy("environment", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("samples"),
        build_hll_sketch(*LABELS).alias("series"),
        build_hll_sketch("deployment", "instance").alias("pods"),
    )
    return daily.groupingSets(
        [["environment", "day"], ["environment"]], "environment", "day"
    ).agg(
        F.sum("samples").alias("samples"),
        F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("pods")).alias("pod_estimate"),
    )


def find_anomalies(
    samples: DataFrame,
    learn_before: date | datetime,
    group_by: Sequence[str] = ("metric", "deployment", "dag_id", "task_id"),
    min_samples: int = 10,
    threshold: float = 6.0,
) -> DataFrame:
    """Return samples at or after ``learn_before`` that are more than ``threshold`` MADs from their group's baseline.

    ``baseline`` is the median of the group's earlier samples and ``spread`` is their median absolute deviation (MAD),
    so both are robust to past outliers. Groups with fewer than ``min_samples`` earlier samples or zero MAD are skipped.
    """
    value, weight = F.col("value"), F.col("weight")
    with IntermediateResults(samples.sparkSession) as intermediates:
        training = intermediates.store(
            histogram(
                clean_samples(samples.filter(F.col("ts") < to_utc(learn_before))),
                group_by,
                value,
            )
        )
        eligible_groups = (
            training.groupBy(*group_by)
            .agg(F.sum(weight).alias("samples"))
            .filter(F.col("samples") >= min_samples)
        )
        medians = exact_median(training, group_by, "baseline", intermediates)
        baselines = intermediates.store(
            null_safe_join(medians, eligible_groups, group_by, "left_semi")
        )
        keys = [*group_by, "baseline"]
        abs_deviations = histogram(
            null_safe_join(training, baselines, group_by),
            keys,
            F.abs(value - F.col("baseline")),
            weight,
        )
        mads = exact_median(
            intermediates.store(abs_deviations), keys, "spread", intermediates
        )
        models = materialize(
            mads.withColumn("spread", round_for_comparison(F.col("spread"))).filter(
                F.col("spread") > 0
            )
        )
    raw_score = F.try_divide(value - F.col("baseline"), "spread")
    # Rounding is slow, so skip it for samples well below the threshold.
    score = F.when(F.abs(raw_score) > threshold - 1, F.round(raw_score, 6)).alias(
        "score"
    )
    joined = null_safe_join(
        clean_samples(samples.filter(F.col("ts") >= to_utc(learn_before))),
        models,
        group_by,
    )
    return joined.select(*LABELS, "ts", value, "baseline", "spread", score).filter(
        F.abs("score") > threshold
    )
