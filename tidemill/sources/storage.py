"""Utilities for folders and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemill.scratch import unique_name
from tidemill.session import resolve_hadoop_path


def for_each_path(
    func: Callable[[str], None], paths: Iterable[str], max_workers: int = 16
) -> None:
    """Apply ``func`` to each path in a thread pool, since small storage calls are I/O-bound."""
    with ThreadPoolExecutor(max_workers) as pool:
        list(pool.map(func, paths))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, which may be a glob."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything other than the output files of a previous export."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    _, export_glob = resolve_hadoop_path(
        spark, escape_glob(folder) + "/{part-*,_SUCCESS,_temporary,.*.crc}"
    )
    if len(file_system.listStatus(hadoop_path)) > len(
        file_system.globStatus(export_glob)
    ):
        raise FileExistsError(f"{folder} holds files that are not an earlier export")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme and authority."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(unique_name(".draft"))
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def file_path() -> Column:
    """Return each row's source file path as a column. Filtering on it prunes files before they are opened."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
