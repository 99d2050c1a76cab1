"""Column-level data profiles, each computed in a single table scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tidemill.functions.values import column
from tidemill.operators.frames import create_summary_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, declared type, nullability, default, row and null counts and max string length."""

    def profile_field(position: int, field: StructField) -> Column:
        values = column(field.name)
        max_length = (
            F.max(F.length(values))
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("int")
        )
        declared_type = field.metadata.get(
            "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(declared_type).alias("data_type"),
            F.lit(field.nullable).alias("is_nullable"),
            F.lit(field.metadata.get("CURRENT_DEFAULT"))
            .cast("string")
            .alias("column_default"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(values)).alias("null_count"),
            max_length.alias("max_length"),
        )

    profiles = F.array(
        *[profile_field(position, field) for position, field in enumerate(df.schema, 1)]
    )
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))


def count_values(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and exact row, null and distinct counts.

    The columns are unpivoted into a single column, which shuffles far less data than a distinct count per column.
    """

    def cast_to_string(field: StructField) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so they count as the same value.
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return (column(field.name) + 0.0 if is_float else column(field.name)).cast(
            "string"
        )

    unpivoted = df.select(
        F.posexplode(F.array(*map(cast_to_string, df.schema))).alias("at", "value")
    )
    counts = (
        unpivoted.groupBy("at", "value")
        .count()
        .groupBy((F.col("at") + 1).alias("position"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    schema_rows = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(df.schema, 1)
    ]
    schema_df = create_summary_df(
        df.sparkSession,
        schema_rows,
        "position int, column_name string, data_type string",
    )
    return schema_df.join(counts, "position", "left").fillna(0)
