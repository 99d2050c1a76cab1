"""Null handling and strict string conversions that return null for malformed input."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

# Strings that source feeds use to represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "null", "NaN")

_INTEGER_REGEX = r"[+-]?[0-9]+"
_DECIMAL_REGEX = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER_REGEX = _DECIMAL_REGEX + r"(?:[eE][+-]?[0-9]+)?"
_DATE_REGEX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_REGEX = _DATE_REGEX + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Spark's casts accept padded and partial values, such as "2024" for a date. These regexes reject them.
_TYPE_REGEXES = (
    (IntegralType, _INTEGER_REGEX),
    (FractionalType, _NUMBER_REGEX),
    (DateType, _DATE_REGEX),
    ((TimestampType, TimestampNTZType), _TIMESTAMP_REGEX),
)


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quote_name(name))


def quote_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(
    values: Sequence[bool] | Sequence[int] | Sequence[float] | Sequence[str],
) -> Column:
    """Build an array of one or more constants. Unlike ``lit``, this does not call the JVM for each element."""
    element_type = {bool: "boolean", int: "bigint", float: "double", str: "string"}[
        type(values[0])
    ]
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a one-row generator so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def regex_fullmatch(text: Column, pattern: str) -> Column:
    """Check whether the regular expression matches all of ``text``."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def is_null_or_empty(text: Column) -> Column:
    """Check whether ``text`` is null or empty."""
    return text.isNull() | (text == "")


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Spark sorts NaN above infinity, so a range check suffices."""
    return (number > float("-inf")) & (number < float("inf"))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def missing_to_null(text: Column) -> Column:
    """Replace any of the ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type`` without trimming; null unless the entire string is a valid value of that type."""
    for type_classes, pattern in _TYPE_REGEXES:
        if isinstance(data_type, type_classes):
            return F.when(regex_fullmatch(text, pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_amount(text: Column) -> Column:
    """Parse a manually entered amount: a plain decimal with an optional sign, ignoring surrounding spaces."""
    return F.when(
        regex_fullmatch(text, f" *+{_DECIMAL_REGEX} *+"), text.try_cast("double")
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(100.0 * part, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``; null if ``previous`` is zero."""
    return percent_of(current - previous, previous)
