"""Repartitioning that scales the partition count with input size to keep the rows per task stable."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.session import get_shuffle_partitions

GROUP_HASH_COLUMN = "_group_hash"

# Rows with repetitive labels expand to about 30 times their stored size when sorted or grouped.
STORED_BYTES_PER_TASK = 4 * 2**20


def estimate_num_partitions(df: DataFrame) -> int:
    """Whole waves of tasks, one for every ``spark.tidemill.storedBytesPerTask`` of the tables behind ``rows``.

    If Spark does not know the size of a source, there are at least as many as the session has shuffle partitions.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    source_sizes = {
        source.semanticHash(): int(str(source.stats().sizeInBytes()))
        for source in sources
    }
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    bytes_per_task = int(
        spark.conf.get("spark.tidemill.storedBytesPerTask", str(STORED_BYTES_PER_TASK))
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(
        sum(size for size in source_sizes.values() if size != unknown_size)
        / (bytes_per_task * num_cores)
    )
    return max(
        num_waves * num_cores,
        (
            get_shuffle_partitions(df)
            if unknown_size in source_sizes.values()
            else num_cores
        ),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Add the hash of ``keys`` as ``GROUP_HASH_COLUMN`` and repartition by it.

    Spark sizes shuffle partitions by compressed bytes, which can put millions of repetitive rows in one task. A window
    or aggregation that lists ``GROUP_HASH_COLUMN`` before the keys reuses this partitioning instead, and mostly sorts
    on the hash alone.
    """
    return df.withColumn(GROUP_HASH_COLUMN, F.xxhash64(*keys)).repartition(
        estimate_num_partitions(df), GROUP_HASH_COLUMN
    )
