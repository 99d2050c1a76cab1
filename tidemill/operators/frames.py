"""Common DataFrame helpers shared by the operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Opening an output file costs a task about as much as writing this many rows.
_ROWS_PER_FILE_OPENED = 2_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], score: Column, lowest: bool = False
) -> DataFrame:
    """Return the row with the highest (or lowest) non-null ``score`` per key, using map-side partial aggregation."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    top_row = (F.min_by if lowest else F.max_by)(values, score).alias("_best")
    return df.groupBy(*keys).agg(top_row).select(*keys, "_best.*").select(*df.columns)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job's counts and outcomes, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_by_day(
    df: DataFrame, day_column: str, row_counts: Mapping[date, int]
) -> DataFrame:
    """Repartition the days in ``row_counts`` for a partitioned write with balanced tasks and few files per day.

    Each day gets a contiguous range weighted by its approximate row count, and the total range is split evenly into
    partitions. Small days therefore share a task, and a day with a third of the rows gets a third of the tasks.
    """
    spark, days = df.sparkSession, sorted(row_counts)
    weights = [row_counts[day] + _ROWS_PER_FILE_OPENED for day in days]
    total = max(sum(weights), 1)
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total // (5 * _ROWS_PER_FILE_OPENED) + 1,
    )
    ranges = create_summary_df(
        spark,
        zip(days, accumulate(weights), weights),
        f"{day_column} date, _end long, _width long",
    )
    offset = (
        F.col("_end")
        - 1
        - F.pmod(F.xxhash64(*[df[i] for i in range(len(df.columns))]), "_width")
    )
    repartitioned = df.join(F.broadcast(ranges), day_column).repartitionById(
        num_tasks, (offset / total * num_tasks).cast("int")
    )
    return repartitioned.select(df["*"]).sortWithinPartitions(day_column)
