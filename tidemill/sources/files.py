"""File readers with schema inference."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemill.errors import SourceUnavailable
from tidemill.functions.values import column, parse_as
from tidemill.operators.frames import union_all
from tidemill.scratch import materialize
from tidemill.sources import buckets, storage
from tidemill.sources.delimited import read_by_header, with_header

FORMATS = ("csv", "json", "parquet", "orc")

# A string column is cast to the first of these types that all its non-null values parse as.
INFERRED_TYPES = (LongType(), DoubleType(), DateType(), TimestampType())

# More distinct header names than this indicates that the files have no header row.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class InferredTable:
    """A typed DataFrame and the number of files containing each column, keyed by exact header name in column order."""

    rows: DataFrame
    file_counts: Mapping[str, int]


def infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each string column of ``df`` to the narrowest type that fits all its values, inferred in a single pass."""
    candidates = [
        (name, data_type) for name in df.columns for data_type in INFERRED_TYPES
    ]
    parse_checks = [
        F.bool_and(
            F.when(column(n).isNotNull(), parse_as(column(n), dtype).isNotNull())
        )
        for n, dtype in candidates
    ]
    inferred_types: dict[str, DataType] = {}
    for (name, data_type), is_parseable in zip(
        candidates, df.agg(*parse_checks).first()
    ):
        if is_parseable:
            inferred_types.setdefault(name, data_type)
    return df.withColumns(
        {
            name: column(name).cast(data_type)
            for name, data_type in inferred_types.items()
        }
    )


def read_csv_with_headers(files_df: DataFrame, delimiter: str = ",") -> InferredTable:
    """Union the listed CSV files by header name and infer column types from all values in all files.

    Columns are ordered by their average header position. Header matching is case-sensitive, but table columns cannot
    differ only in case, so the later of ``region`` and ``Region`` gets a suffix, as in ``Region_2``.
    """
    files_df = with_header(files_df, delimiter)
    header_names_df = files_df.select(
        F.posexplode(F.array_distinct("header")).alias("at", "name")
    )
    header_stats_df = header_names_df.groupBy("name").agg(
        F.count("*").alias("files"), F.avg("at").alias("at")
    )
    file_counts = {
        row.name: row.files
        for row in header_stats_df.orderBy("at", "name")
        .limit(MAX_COLUMNS + 1)
        .collect()
    }
    if not file_counts:
        raise SourceUnavailable("none of the files is readable")
    if len(file_counts) > MAX_COLUMNS:
        raise ValueError(
            f"the files' first lines hold over {MAX_COLUMNS} different names"
        )
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in _sanitize_column_names(file_counts)
        ]
    )
    raw_df = read_by_header(
        files_df, string_schema, delimiter=delimiter, header_names=list(file_counts)
    )
    return InferredTable(infer_column_types(materialize(raw_df)), file_counts)


def _sanitize_column_names(names: Iterable[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidates = (
            f"{name}_{suffix}" if suffix > 1 else name for suffix in itertools.count(1)
        )
        column_name = next(
            candidate
            for candidate in candidates
            if candidate and candidate.lower() not in used_names
        )
        used_names[column_name.lower()] = column_name
    return list(used_names.values())


def read_files(
    spark: SparkSession, folders: Sequence[str], file_format: str = "csv"
) -> DataFrame:
    """Recursively read ``folders`` into one DataFrame, matching columns by name and inferring the schema.

    Missing paths are skipped. Raises ``SourceUnavailable`` if all paths are missing.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    existing_folders = [folder for folder in folders if storage.exists(spark, folder)]
    if not existing_folders:
        raise SourceUnavailable(f"none of {list(folders)} exists")
    if file_format == "csv":
        return read_csv_with_headers(
            union_all(
                buckets.read_objects(spark, folder) for folder in existing_folders
            )
        ).rows
    return spark.read.load(
        existing_folders,
        file_format,
        recursiveFileLookup=True,
        mergeSchema=True,
        ignoreMissingFiles=True,
    )
