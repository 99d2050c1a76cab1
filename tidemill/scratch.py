"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tidemill.session import resolve_hadoop_path

_folder_lock = threading.Lock()
_created_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = local_folder().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def local_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that lasts until the process exits. Remote executors cannot access it."""
    return tempfile.TemporaryDirectory(prefix="tidemill-", ignore_cleanup_errors=True)


def unique_name(prefix: str) -> str:
    """Generate a view, table or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this run."""
    folder = f"{parent}/{unique_name(prefix)}"
    _created_folders.add(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return new_folder_path(get_shared_folder(spark), prefix)


def delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory registered by :func:`new_folder_path` in this run. Raise ``ValueError`` for any other path."""
    if folder not in _created_folders:
        raise ValueError(f"{folder} was not made by this run")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
    _created_folders.remove(folder)


def store_in(
    folder: str, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new directory as Parquet and read them back."""
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory so they are computed only once.

    Downstream steps can prune columns, and joins are planned from the actual size: a result under Spark's broadcast
    threshold is broadcast, and a larger one is shuffled with its skewed partitions split.
    """
    return store_in(new_scratch_path(rows.sparkSession, "step"), rows)


class IntermediateResults(AbstractContextManager):
    """Context manager that stores a job's intermediate results and deletes them on exit, even after an error."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Like :func:`materialize`, but the result is valid only inside the ``with`` block."""
        folder = new_scratch_path(self._spark, "step")
        self._folders.append(folder)
        return store_in(folder, rows, partition_by)

    def __exit__(self, *error: object) -> None:
        while self._folders:
            delete_scratch_folder(self._spark, self._folders.pop())


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of a ``with`` block, using :class:`IntermediateResults`."""
    with IntermediateResults(rows.sparkSession) as intermediates:
        yield intermediates.store(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and the order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
