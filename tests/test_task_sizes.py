"""Tests that partition counts scale with the size of the samples, even when ``spark.sql.shuffle.partitions`` is low."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import time_at, sample, table
from tidemill.monitoring import series
from tidemill.operators.spreading import estimate_num_partitions
from tidemill.scratch import store_in


@pytest.fixture
def samples(spark, tmp_path, setting) -> DataFrame:
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.tidemill.storedBytesPerTask", "500")
    rows = [sample("m", 30 * n, float(n), instance=f"pod-{n % 3}") for n in range(200)]
    return store_in(
        str(tmp_path / "samples"), table(spark, "metric_samples", rows).coalesce(1)
    )


def assert_tasks_scale_with_input(result_df: DataFrame, samples: DataFrame) -> None:
    """Assert that every shuffle is sized from the input and that no file scan stage sorts or aggregates."""
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan)
    assert set(shuffles) == {
        (str(estimate_num_partitions(samples)), "REPARTITION_BY_NUM")
    }
    nodes = re.findall(r"(Exchange|Sort|Aggregate|FileScan)\b", plan)
    assert {parent for parent, node in zip(nodes, nodes[1:]) if node == "FileScan"} == {
        "Exchange"
    }


def test_partition_count_scales_with_stored_input_size(
    spark, samples, tmp_path, setting
):
    larger_df = samples.withColumn(
        "value", F.explode(F.sequence(F.lit(1), F.lit(50)))
    ).withColumn("value", F.rand(1))
    assert estimate_num_partitions(
        store_in(str(tmp_path / "more"), larger_df)
    ) > 5 * estimate_num_partitions(samples)
    assert (
        estimate_num_partitions(samples.union(samples))
        == estimate_num_partitions(samples)
        > spark.sparkContext.defaultParallelism
    )
    setting("spark.sql.shuffle.partitions", "37")
    assert (
        estimate_num_partitions(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), samples.schema)
        )
        == 37
    )


def test_gauge_window_partitions_scale_with_input(samples):
    assert_tasks_scale_with_input(series.align_gauges(samples, 300), samples)


def test_trailing_window_partitions_scale_with_input(samples):
    assert_tasks_scale_with_input(
        series.trailing_increases(samples, {"short": 300, "long": 86_400}), samples
    )
    assert_tasks_scale_with_input(series.trailing_mean(samples, 300), samples)
