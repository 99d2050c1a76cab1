"""Epoch-aligned time windows and ticks, using exact integer arithmetic at microsecond precision."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def to_utc(value: date | datetime | None = None) -> datetime:
    """Convert ``value`` to a UTC datetime.

    A date becomes midnight, a naive datetime is assumed to be UTC, and None returns the current time.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def window_index(timestamp: Column, seconds: int | Column) -> Column:
    """Return the index of the half-open tumbling window of length ``seconds`` that contains ``timestamp``."""
    return floor_div(F.unix_seconds(timestamp), seconds)


def window_start(timestamp: Column, seconds: int | Column) -> Column:
    """Return the start of the half-open tumbling window of length ``seconds`` that contains ``timestamp``."""
    return F.timestamp_seconds(window_index(timestamp, seconds) * seconds)


def ceil_tick_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of the first tick at or after ``timestamp``, with ticks spaced ``seconds`` apart."""
    return -floor_div(-F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def add_seconds(timestamp: Column, seconds: int | Column) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )
