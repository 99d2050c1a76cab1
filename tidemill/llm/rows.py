"""Surrogate row keys, which let an operator process a narrow projection and join its results back afterwards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemill.functions.values import column
from tidemill.operators.frames import create_summary_df
from tidemill.scratch import materialize, unique_name

# monotonically_increasing_id() stores the row index within a partition in these low bits, and the partition id above.
_ROW_BITS = 33

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes. Use only around code that materializes all its results.

    Executor disks then hold shuffle data for one step at a time, instead of every step until the next GC.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a join with documents.

    That side grows with the corpus, so it must not be broadcast. The hint also avoids sorting the documents.
    """
    return narrow_df.hint("shuffle_hash")


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive 0-based row numbers in ``order_by`` order.

    The sort is distributed, and only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn(
            output_column, F.monotonically_increasing_id()
        )
    )
    partition_col = unique_name("task")
    offset_col = unique_name("shift")
    sorted_df = sorted_df.withColumn(
        partition_col, F.shiftright(output_column, _ROW_BITS)
    )
    partition_sizes = sorted(sorted_df.groupBy(partition_col).count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (partition_id, start - (partition_id << _ROW_BITS))
        for (partition_id, _), start in zip(partition_sizes, starts)
    ]
    joined_df = sorted_df.join(
        F.broadcast(
            create_summary_df(
                rows.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
            )
        ),
        partition_col,
    )
    return joined_df.withColumn(
        output_column, F.col(output_column) + F.col(offset_col)
    ).drop(partition_col, offset_col)


class KeyedRows:
    """Rows with a unique integer ``key`` that has the same sort order as their ids.

    Unique integer ids are used directly as keys; checking this scans only the id column. If ids are null, duplicated or
    non-integer, the rows are materialized once and numbered by id (nulls last), with ties broken by a content hash.
    """

    def __init__(self, rows: DataFrame, id_column: str) -> None:
        self._id = id_column
        self._key = unique_name("key")
        self.count, distinct_count = rows.agg(
            F.count("*"), F.count_distinct(id_column)
        ).first()
        self._ids_are_keys = self.count == distinct_count and isinstance(
            rows.schema[id_column].dataType, IntegralType
        )
        if self._ids_are_keys:
            self._rows = rows.withColumn(self._key, F.col(id_column).cast("long"))
        else:
            order_by = [
                F.asc_nulls_last(id_column),
                F.xxhash64(F.struct(*map(column, rows.columns)).cast("string")),
            ]
            self._rows = number_rows(rows, order_by, self._key)

    def select(self, **columns: Column) -> DataFrame:
        """Select ``key`` and the given named expressions."""
        aliased_columns = [expr.alias(name) for name, expr in columns.items()]
        return self._rows.select(F.col(self._key).alias("key"), *aliased_columns)

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Left join ``results_df`` onto the original rows. It must have at most one row per ``key``."""
        results_df = results_df.withColumnRenamed("key", self._key)
        result_columns = [name for name in results_df.columns if name != self._key]
        return (
            self._rows.drop(*result_columns)
            .join(hint_shuffle_hash(results_df), self._key, "left")
            .drop(self._key)
        )

    def keys_to_ids(self, results_df: DataFrame, key_column: str) -> DataFrame:
        """Map the keys in ``key_column`` of ``results_df`` back to the original row ids."""
        if self._ids_are_keys:
            return results_df
        ids_df = self._rows.select(self._key, F.col(self._id).alias(key_column))
        return (
            results_df.withColumnRenamed(key_column, self._key)
            .join(ids_df, self._key)
            .select(*results_df.columns)
        )
