"""Run selected plans with fault injection: every task that reads a table fails partway through its first attempt."""

from __future__ import annotations

import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
from tidemill.plans import loads
from tidemill.sources.datasets import load


def die_once(batches):
    for batch in batches:
        if TaskContext.get().attemptNumber() == 0:
            yield batch.slice(0, len(batch) // 2)
            raise RuntimeError("this attempt was made to fail")
        yield batch


def load_with_task_failure(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    df = load(spark, data_dir, table_name)
    return df.mapInArrow(die_once, df.schema)
