from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_edge_case_tables
from tidemill.session import create_local_session
from tidemill.sources.tables import Namespace

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "the warehouse"),
    }
    return create_local_session(4, spark_conf)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_small_pieces(setting):
    """Force even small inputs to span multiple partitions and Arrow batches."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "7")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "11")


@pytest.fixture
def store(spark) -> Namespace:
    return Namespace.scratch(spark, "test")


@pytest.fixture
def left_behind(spark):
    """Return a function listing the columns of each intermediate result the test left in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("step_*"))
    return lambda: [
        pq.read_table(path).column_names
        for path in set(checkpoint_dir.glob("step_*")) - existing_paths
    ]


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["as given", "with odd rows"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "as given":
        return str(data_root / "sf0.01")
    return write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))
