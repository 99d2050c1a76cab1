"""Load tables from files, other tables and change logs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tidemill.functions.clock import to_utc
from tidemill.functions.values import column, parse_as
from tidemill.operators.changes import apply_changes, is_valid_change
from tidemill.operators.frames import all_of
from tidemill.operators.inventory import count_lines
from tidemill.scratch import materialize, materialized
from tidemill.session import run_concurrently
from tidemill.sources.delimited import read_fields
from tidemill.sources.files import read_files
from tidemill.sources.tables import Table

log = logging.getLogger(__name__)


def load_files(
    folders: Sequence[str], target: Table, file_format: str = "csv"
) -> DataFrame:
    """Overwrite ``target`` with the CSV, JSON Lines, Parquet or ORC files under ``folders``, inferring the schema."""
    return target.replace(read_files(target.spark, folders, file_format))


def append_delimited(
    files_df: DataFrame,
    target: Table,
    delimiter: str = ",",
    header: bool = True,
    required: Collection[str] = (),
) -> DataFrame:
    """Append the listed delimited files to an existing table by column position, and return each file's load status.

    Only empty fields are read as null. A record is invalid if it has the wrong number of fields, a field does not
    parse as its column's type, or a ``required`` column is null. One invalid record rejects its whole file; the other
    files are appended in one commit.
    """
    is_rejected = F.col("bad_records") > 0
    status_columns = {
        "status": F.when(is_rejected, "refused").otherwise("loaded"),
        "rows_appended": F.when(is_rejected, 0).otherwise(F.col("records")),
    }
    fields_df = read_fields(files_df, ["object_name"], delimiter, header)
    with materialized(
        _parse_fields_by_position(fields_df, target.read().schema, required)
    ) as records_df:
        counts_df = records_df.groupBy("object_name").agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("good")).alias("bad_records"),
        )
        file_counts_df = (
            files_df.select("object_name")
            .join(counts_df, "object_name", "left")
            .fillna(0)
        )
        results_df = materialize(file_counts_df.withColumns(status_columns))
        target.append(
            records_df.join(
                results_df.filter(is_rejected), "object_name", "left_anti"
            ).select("row.*")
        )
    return results_df


def _parse_fields_by_position(
    records_df: DataFrame, schema: StructType, required: Collection[str]
) -> DataFrame:
    """Replace ``fields`` with the typed struct ``row`` and the validity flag ``good``."""
    values = []
    checks = [F.size("fields") == len(schema)]
    for index, field in enumerate(schema):
        text = F.get("fields", index)
        value = parse_as(F.when(text != "", text), field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.when(text == "NaN", text.cast(field.dataType)).otherwise(value)
        values.append(value.alias(field.name))
        checks.append(
            F.col("row")[field.name].isNotNull()
            | ((text == "") & (field.name not in required))
        )
    return (
        records_df.withColumn("row", F.struct(*values))
        .withColumn("good", all_of(checks))
        .drop("fields")
    )


def record_file_counts(
    files_df: DataFrame, results_table: Table, now: datetime | None = None
) -> DataFrame:
    """Count each file's lines and bytes, append the successful results to ``results_table``, and return all results."""
    results_df = materialize(count_lines(files_df))
    results_table.append(
        results_df.filter(F.col("status") == "success").withColumn(
            "processed_at", F.lit(to_utc(now))
        )
    )
    return results_df


def copy_table(
    source: Table | DataFrame,
    target: Table,
    columns: Sequence[str] | None = None,
    where: str | Column | None = None,
    create: bool = False,
    truncate: bool = False,
) -> int:
    """Copy rows into ``target`` by column position, filling its extra columns with null, and return its row count.

    With ``create``, a missing target is created from the copied columns. With ``truncate``, the target is overwritten
    atomically, so that a failed copy does not leave it empty.
    """
    source_df = source.read() if isinstance(source, Table) else source
    source_df = (source_df if where is None else source_df.filter(where)).select(
        *map(column, columns or source_df.columns)
    )
    if create:
        target.create(source_df.schema)
    schema = target.read().schema
    if len(source_df.columns) > len(schema):
        raise ValueError(f"{target.name} has only {len(schema)} columns")
    padded_df = source_df.toDF(*schema.names[: len(source_df.columns)]).withColumns(
        {name: F.lit(None) for name in schema.names[len(source_df.columns) :]}
    )
    aligned_df = padded_df.select(
        *[column(field.name).cast(field.dataType) for field in schema]
    )
    if truncate:
        target.replace(aligned_df)
    else:
        target.append(aligned_df)
    row_count = target.count()
    log.info("%s holds %d rows after the copy", target.name, row_count)
    return row_count


def merge_changes(
    target: Table, changes_df: DataFrame, keys: Sequence[str], quarantine_table: Table
) -> DataFrame:
    """Apply a change log to ``target`` and write invalid changes to ``quarantine_table``. The merge is idempotent."""
    invalid_df = changes_df.filter(~is_valid_change(keys))
    staged, _ = run_concurrently(
        target.spark,
        [
            lambda: target.stage(apply_changes(target.read(), changes_df, keys)),
            lambda: quarantine_table.replace(
                quarantine_table.read_or_empty(invalid_df)
                .unionByName(invalid_df)
                .distinct()
            ),
        ],
    )
    target.publish(staged)
    return target.read()
