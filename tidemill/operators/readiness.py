"""Pre-load readiness checks, evaluated together in a single scan over a whole DataFrame or per day."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.dates import date_sequence
from tidemill.functions.values import is_true
from tidemill.operators.frames import union_all
from tidemill.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCountCheck:
    """Passes if at least ``min_rows`` rows match the SQL condition ``where``. Defaults to a non-empty check."""

    name: str
    min_rows: int = 1
    where: str = "true"

    def measure(self) -> Column:
        return F.count_if(F.expr(self.where))

    def assess(self, metric: Column) -> tuple[Column, Column]:
        row_count = F.coalesce(metric, F.lit(0))
        return row_count, row_count >= self.min_rows


@dataclass(frozen=True)
class FirstValueCheck:
    """Passes if the SQL expression ``value``, in the first row by ``order_by``, equals or contains ``expected``.

    A null value equals an expected None, but the check fails on empty input.
    """

    name: str
    value: str
    order_by: str
    expected: Any
    exact: bool = True

    def measure(self) -> Column:
        return F.min_by(
            F.struct(F.expr(self.value).alias("value")), F.expr(self.order_by)
        )

    def assess(self, metric: Column) -> tuple[Column, Column]:
        value = metric["value"]
        matches = (
            value.eqNullSafe(self.expected)
            if self.exact
            else value.cast("string").contains(str(self.expected))
        )
        return value, metric.isNotNull() & is_true(matches)


Check = RowCountCheck | FirstValueCheck


def check_rows(
    df: DataFrame, checks: Sequence[Check], fail_on_error: bool = False
) -> DataFrame:
    """Run ``checks`` on ``df`` and return one row per check, with the ``observed`` value and whether it ``passed``.

    A check that cannot be evaluated is reported as failed, or raises if ``fail_on_error`` is set.
    """
    return _evaluate_checks(
        df.sparkSession.range(0, 1, 1, 1).drop("id"), df.agg, checks, fail_on_error
    )


def check_days(
    df: DataFrame,
    day_column: str,
    start: date,
    end: date,
    checks: Sequence[Check],
    fail_on_error: bool = False,
) -> DataFrame:
    """Like :func:`check_rows`, but per ``run_date`` from ``start`` through ``end``, including days with no rows."""
    date_spine = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(date_sequence(start, end)).alias("run_date")
    )
    by_day = df.filter(F.col(day_column).between(start, end)).groupBy(
        F.col(day_column).alias("run_date")
    )

    def aggregate_by_day(*metrics: Column) -> DataFrame:
        return date_spine.join(by_day.agg(*metrics), "run_date", "left")

    return _evaluate_checks(date_spine, aggregate_by_day, checks, fail_on_error)


def _evaluate_checks(
    groups: DataFrame,
    aggregate: Callable[..., DataFrame],
    checks: Sequence[Check],
    fail_on_error: bool,
) -> DataFrame:
    """Evaluate all ``checks`` in one pass. On error, retry them individually to isolate the ones that raise."""

    def build_result(check: Check, observed: Column, passed: Column) -> list[Column]:
        name = F.lit(check.name).alias("check_name")
        return [name, observed.cast("string").alias("observed"), passed.alias("passed")]

    try:
        metrics = aggregate(
            *[check.measure().alias(f"_{i}") for i, check in enumerate(checks)]
        )
        results = [
            F.struct(*build_result(check, *check.assess(F.col(f"_{i}"))))
            for i, check in enumerate(checks)
        ]
        return materialize(metrics.select(*groups.columns, F.inline(F.array(*results))))
    except (PySparkException, Py4JJavaError) as error:
        if fail_on_error:
            raise
        if len(checks) > 1:
            return union_all(
                _evaluate_checks(groups, aggregate, [check], False) for check in checks
            )
        log.warning("check %s could not be evaluated: %s", checks[0].name, error)
        return groups.select("*", *build_result(checks[0], F.lit(None), F.lit(False)))
