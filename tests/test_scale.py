"""Tests for cluster readiness: physical plan shapes, skew handling and recovery from task failures."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill import scratch
from tidemill.operators.constraints import flag_matches
from tidemill.operators.frames import repartition_by_day
from tidemill.sources.datasets import load
from tidemill.sources.http import build_replay_requests

LEAP_DAY = date(2024, 2, 29)


@pytest.fixture
def read(spark, data_root, setting):
    setting("spark.sql.maxMetadataStringLength", "5000")
    return lambda name: load(spark, str(data_root / "sf0.001"), name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", physical_plan(df))


def assert_distributed_and_jvm_only(df: DataFrame) -> None:
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|Python|MapInArrow",
        physical_plan(df),
    )


def test_calls_per_request_are_limited_before_shuffle(read):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        physical_plan(build_replay_requests(read("http_calls"), 3)),
    )


def test_skewed_day_is_split_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "12")
    rows_per_day = {
        LEAP_DAY + timedelta(days=offset): 10_000 if offset else 110_000
        for offset in range(20)
    }
    offset = F.when(F.col("id") < 200_000, F.col("id") % 20).otherwise(0).cast("int")
    df = repartition_by_day(
        spark.range(300_000).withColumn("day", F.date_add(F.lit(LEAP_DAY), offset)),
        "day",
        rows_per_day,
    )
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_distinct("day"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 300_000
        and max(row[1] for row in partition_stats) < 30_000
    )
    assert sum(row[2] for row in partition_stats) < len(rows_per_day) + len(
        partition_stats
    )


def test_skewed_join_key_is_split_when_lookup_is_too_large_to_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "40")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    child_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    parent_df = spark.range(100_000).select((F.col("id") % 50_000).alias("key"))
    with scratch.IntermediateResults(spark) as intermediates:
        flagged_df = flag_matches(child_df, parent_df, ["key"], "found", intermediates)
        partition_stats = (
            flagged_df.groupBy(F.spark_partition_id())
            .agg(F.expr("count_if(key = 0 AND found)"), F.max("id"))
            .collect()
        )
    hot_key_counts = [row[1] for row in partition_stats]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 10_000


def test_intermediates_use_checkpoint_dir_and_cleanup_rejects_other_paths(
    spark, tmp_path
):
    with scratch.materialized(spark.range(3)) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert (
            folder.parent.resolve()
            == Path(spark.conf.get("spark.checkpoint.dir")).resolve()
        )
    assert not folder.exists()
    with pytest.raises(ValueError, match="not made by this run"):
        scratch.delete_scratch_folder(spark, str(tmp_path))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_results_survive_task_failures_in_external_session(data_root, tmp_path):
    """Run in a subprocess, in another time zone and from a directory where workers cannot import the package."""
    script = Path(__file__).with_name("lost_tasks.py")
    command = [sys.executable, str(script), str(data_root / "sf0.001")]
    environment = os.environ | {"TZ": "Pacific/Auckland"}
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
