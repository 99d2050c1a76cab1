"""Parquet tables in the Spark catalog that can be safely overwritten under the same name.

Spark cannot overwrite a table that it is reading, and a failed overwrite loses the existing data. New data is therefore
*staged* in a separate folder and then *published* by pointing the catalog entry at it. A failure before publishing
leaves the table unchanged, and running queries keep reading the folder they started on.
Cleanup of superseded folders is left to the storage lifecycle rules.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.errors import EmptyLoad, SourceUnavailable, TableExists
from tidemill.functions.values import column, is_true, quote_name
from tidemill.scratch import new_folder_path, get_shared_folder, store_in, unique_name
from tidemill.session import run_concurrently
from tidemill.sources import storage

WRITE_MODES = ("replace", "append", "fail")


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_definitions_ddl(schema: StructType) -> str:
    """Return the column DDL for ``schema`` with every column nullable, as in any file-based table."""
    return schema.toNullable().toDDL()


@dataclass(frozen=True)
class Namespace:
    """A group of tables. It is created on the first write, at ``location`` or else in the warehouse folder."""

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Namespace:
        """Return a uniquely named namespace located in the shared folder."""
        name = unique_name(label)
        return cls(spark, name, f"{get_shared_folder(spark)}/{name}")

    def table(self, name: str) -> Table:
        return Table(self, name)

    def ensure(self) -> str:
        """Create the namespace if it does not exist, and return its location."""
        location_clause = (
            f" LOCATION {sql_string_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_name(self.name)}{location_clause}"
        )
        return self.location or unquote(
            self.spark.catalog.getDatabase(self.name).locationUri
        )

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        """Stage new data for several tables concurrently, without publishing it."""
        writes = [
            partial(self.table(name).stage, rows) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def publish_all(self, staged_writes: Mapping[str, StagedWrite]) -> None:
        """Publish several tables in order. If one fails, roll back those already published."""
        with ExitStack() as stack:
            for name, staged in staged_writes.items():
                stack.enter_context(self.table(name).publishing(staged))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables by staging all of them first and then publishing them in the given order."""
        self.publish_all(self.stage_all(tables))


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a staging folder, where it can be inspected before it is published."""

    folder: str
    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table, which may not exist yet."""

    namespace: Namespace
    short_name: str

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def name(self) -> str:
        return f"{self.namespace.name}.{self.short_name}"

    @property
    def identifier(self) -> str:
        """The qualified table name, quoted for SQL."""
        return f"{quote_name(self.namespace.name)}.{quote_name(self.short_name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        if not self.exists():
            raise SourceUnavailable(f"table {self.name} does not exist")
        # Streams and other sessions add files without invalidating this session's cached file listing.
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return self.read() if self.exists() else template_df.limit(0)

    def count(self) -> int:
        return self.read().count()

    def count_days(
        self, day_column: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Count rows per day from ``start_date`` to ``end_date`` inclusive, omitting days with no rows."""
        return (
            self.read()
            .filter(column(day_column).between(start_date, end_date))
            .groupBy(column(day_column))
            .count()
        )

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            folder = self._new_folder()
            storage.make_folder(self.spark, folder)
            self._register(schema, folder, [partition_by] if partition_by else [])

    def truncate(self) -> None:
        """Remove all rows from the table. Fails if it does not exist."""
        self.replace(self.read().limit(0))

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        if self.exists():
            self.spark.sql(f"DROP TABLE {self.identifier}")

    def stage(
        self, rows: DataFrame, partition_by: Sequence[str] | None = None
    ) -> StagedWrite:
        """Write ``rows`` to a staging folder without changing the table. Defaults to the table's partitioning."""
        if partition_by is None:
            partition_by = [
                name for name in self.partition_columns() if name in rows.columns
            ]
        folder = self._new_folder()
        if not partition_by:
            return StagedWrite(folder, store_in(folder, rows))
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        rows.hint("rebalance", *map(column, partition_by)).write.parquet(
            folder, partitionBy=list(partition_by)
        )
        return StagedWrite(
            folder, self.spark.read.schema(rows.schema).parquet(folder), partition_by
        )

    def publish(self, staged: StagedWrite) -> None:
        """Replace the table's contents with the staged data.

        For an unpartitioned table with an unchanged schema this is one atomic catalog update. Otherwise the old and new
        tables are swapped by renaming, and the table briefly does not exist between the two renames.
        """
        with self.publishing(staged):
            pass

    @contextmanager
    def publishing(self, staged: StagedWrite) -> Iterator[None]:
        """Context manager form of :meth:`publish` that rolls back if the ``with`` block raises."""
        staging_table, backup_table = (
            self.namespace.table(unique_name(self.short_name)) for _ in range(2)
        )
        is_compatible = (
            self.exists()
            and self._layout() == ("parquet", [])
            and self.read().dtypes == staged.rows.dtypes
        )
        with ExitStack() as rollback:
            if is_compatible and not staged.partition_by:
                rollback.callback(
                    self._point_at,
                    _describe_table(self.spark, self.identifier)["location"],
                )
                self._point_at(staged.folder)
            elif not self.exists() and not staged.partition_by:
                self._register(staged.rows.schema, staged.folder)
                rollback.callback(self.drop)
            else:
                staging_table._register(
                    staged.rows.schema, staged.folder, staged.partition_by
                )
                rollback.callback(staging_table.drop)
                if staged.partition_by:
                    self.spark.catalog.recoverPartitions(staging_table.identifier)
                if self.exists():
                    self._rename_to(backup_table)
                    rollback.callback(backup_table._rename_to, self)
                staging_table._rename_to(self)
                rollback.callback(self._rename_to, staging_table)
            yield
            rollback.pop_all()
        backup_table.drop()

    def publish_partitions(
        self, staged: StagedWrite, partition_values: Collection[int]
    ) -> None:
        """Point the given partitions at their staged data, one atomic update each. Other partitions are unchanged."""
        (partition_column,) = staged.partition_by
        locations = {
            f"PARTITION ({quote_name(partition_column)} = {value})": f"{staged.folder}/{partition_column}={value}"
            for value in partition_values
        }
        for folder in locations.values():
            storage.make_folder(self.spark, folder)
        partition_clauses = " ".join(
            f"{partition_spec} LOCATION {sql_string_literal(folder)}"
            for partition_spec, folder in locations.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partition_clauses}"
        )
        for partition_spec, folder in locations.items():
            self._point_at(folder, partition_spec)

    def partition_columns(self) -> list[str]:
        """Return the table's partition columns, or an empty list if it does not exist."""
        return self._layout()[1] if self.exists() else []

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the new contents."""
        staged = self.stage(rows)
        self.publish(staged)
        return staged.rows

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name and creating the table if it does not exist."""
        if self.exists():
            rows.select(*map(column, self.read().columns)).write.insertInto(
                self.identifier
            )
        else:
            self.replace(rows)

    def write(self, rows: DataFrame, mode: str = "replace") -> None:
        """Write ``rows`` in one of ``WRITE_MODES``. Empty input indicates an upstream failure and is rejected."""
        validate_load(self, rows, mode)
        if mode == "append":
            self.append(rows)
        else:
            self.replace(rows)

    def replace_days(
        self,
        rows: DataFrame,
        day_column: str,
        days: Sequence[date],
        empty_days: Collection[date] | None = None,
    ) -> None:
        """Overwrite the data for ``days`` with ``rows``, leaving all other days unchanged.

        Days with no input rows are cleared; pass them as ``empty_days``, if known, to avoid a scan. The write is
        idempotent, so rerunning it recovers from a partial failure. A new table is partitioned by day; an existing
        unpartitioned table is rewritten once to partition it by day.
        """
        if self.exists() and self.partition_columns() != [day_column]:
            other_days_df = self.read().filter(~is_true(column(day_column).isin(*days)))
            self.publish(
                self.stage(
                    other_days_df.unionByName(rows),
                    self.partition_columns() or [day_column],
                )
            )
            return
        if empty_days is None:
            empty_days = set(days) - {
                day for (day,) in rows.select(column(day_column)).distinct().collect()
            }
        self.replace_partitions(rows, day_column)
        if partitions_to_drop := [
            f"PARTITION ({quote_name(day_column)} = '{day}')" for day in empty_days
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(partitions_to_drop)}"
            )

    def replace_partitions(self, rows: DataFrame, partition_by: str) -> None:
        """Overwrite the partitions present in ``rows``. Each task writes a file to every partition it has rows for."""
        self.create(rows.schema, partition_by)
        overwrite_partitions(
            rows.select(*map(column, self.read().columns)), self.identifier
        )

    def _new_folder(self) -> str:
        return new_folder_path(
            f"{self.namespace.ensure()}/{self.short_name}.versions", "version"
        )

    def _register(
        self, schema: StructType, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        partition_ddl = partition_clauses_ddl(*partition_by) if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {self.identifier} ({column_definitions_ddl(schema)}) USING parquet {partition_ddl} LOCATION {sql_string_literal(folder)}"
        )

    def _point_at(self, folder: str, partition_spec: str = "") -> None:
        self.spark.sql(
            f"ALTER TABLE {self.identifier} {partition_spec} SET LOCATION {sql_string_literal(folder)}"
        )

    def _rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} RENAME TO {target.identifier}")

    def _layout(self) -> tuple[str, list[str]]:
        """Return the table's file format and partition columns."""
        metadata = _describe_table(self.spark, self.identifier)
        return metadata.get("provider", "").lower(), metadata.get(
            "partition_columns", []
        )


def validate_load(target, rows: DataFrame, mode: str) -> None:
    """Raise if ``mode`` is unknown, ``target`` already exists in ``fail`` mode, or ``rows`` is empty."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "fail" and target.exists():
        raise TableExists(f"table {target.name} exists")
    if rows.isEmpty():
        raise EmptyLoad(f"no rows to load into {target.name}")


def partition_clauses_ddl(*partition_columns: str, **options: str) -> str:
    """Build the OPTIONS and PARTITIONED BY clauses for a table that uses dynamic partition overwrite."""
    options = {**options, "partitionOverwriteMode": "dynamic"}
    options_sql = ", ".join(
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in options.items()
    )
    return f"OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(map(quote_name, partition_columns))})"


def overwrite_partitions(rows: DataFrame, identifier: str) -> None:
    """Overwrite the partitions present in ``rows``. Raises in static overwrite mode, which would clear the others."""
    spark = rows.sparkSession
    options = {
        key.lower(): value
        for key, value in _describe_table(spark, identifier)
        .get("storage_properties", {})
        .items()
    }
    mode = options.get("partitionoverwritemode") or spark.conf.get(
        "spark.sql.sources.partitionOverwriteMode"
    )
    if mode.lower() != "dynamic":
        raise ValueError(
            f"{identifier} needs partitionOverwriteMode 'dynamic', as a table option or session setting"
        )
    rows.write.insertInto(identifier, overwrite=True)


def _describe_table(spark: SparkSession, identifier: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {identifier} AS JSON").first()[0]
    )
