from __future__ import annotations

import pytest


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    """Force even small inputs to span multiple Arrow batches, without the overhead of many tasks."""
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "3",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
