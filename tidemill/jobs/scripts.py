"""Run user-supplied SQL, binding values and tables as parameters instead of interpolating them into the query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidemill.errors import StatementFailed
from tidemill.scratch import materialized, unique_name
from tidemill.sources.tables import Table


@dataclass(frozen=True)
class Statement:
    """A named query whose result later statements can reference as ``IDENTIFIER(:name)``."""

    name: str
    sql: str
    parameters: Mapping[str, Any] = field(default_factory=dict)


def run_query(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``sql``, binding each of ``parameters`` as ``:name`` and each of ``tables`` as ``IDENTIFIER(:name)``."""
    temp_views = {name: unique_name("bound") for name in tables or {}}
    try:
        for name, view_name in temp_views.items():
            tables[name].createTempView(view_name)
        return spark.sql(sql, args={**temp_views, **(parameters or {})})
    finally:
        for view_name in temp_views.values():
            spark.catalog.dropTempView(view_name)


def run_script(
    statements: Sequence[Statement], tables: Mapping[str, DataFrame], target: Table
) -> DataFrame:
    """Run ``statements`` in order and overwrite ``target`` with the final result only if all of them succeed.

    Each result is materialized before the next statement starts, so data errors are attributed to the right statement.
    """
    if not statements:
        raise ValueError("a script needs at least one statement")
    available_tables = dict(tables)
    with ExitStack() as stack:
        for position, statement in enumerate(statements, 1):
            # Wrap the statement in a subquery to reject commands, which would take effect before the script finishes.
            query = f"SELECT * FROM (\n{statement.sql.strip().rstrip(';')}\n)"
            try:
                result_df = run_query(
                    target.spark, query, statement.parameters, available_tables
                )
                if position < len(statements):
                    available_tables[statement.name] = stack.enter_context(
                        materialized(result_df)
                    )
                else:
                    staged = target.stage(result_df)
            except (PySparkException, Py4JJavaError) as error:
                raise StatementFailed(position, statement.name) from error
    target.publish(staged)
    return staged.rows
