"""Date functions. Formats are Spark datetime patterns.

The string-to-string functions return unparseable input unchanged, so that a template or a report
shows the invalid value instead of a null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.values import regex_fullmatch

ISO_DATE_FORMAT = "yyyy-MM-dd"
LENIENT_ISO_DATE_FORMAT = "yyyy-M-d"
# Formats of manually entered dates in the source systems.
INPUT_DATE_FORMATS = (LENIENT_ISO_DATE_FORMAT, "M/d/yyyy")

# Spark's parser throws on invalid input, which is slow. These regexes filter out most of it for the common formats.
_FORMAT_REGEXES = {
    ISO_DATE_FORMAT: "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    LENIENT_ISO_DATE_FORMAT: "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "M/d/yyyy": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
}


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse all of ``text`` using ``pattern``; null unless it is a valid timestamp in the years 1-9999."""
    timestamp = F.try_to_timestamp(text, F.lit(pattern))
    timestamp = F.when(F.year(timestamp).between(1, 9999), timestamp)
    return (
        F.when(regex_fullmatch(text, _FORMAT_REGEXES[pattern]), timestamp)
        if pattern in _FORMAT_REGEXES
        else timestamp
    )


def parse_date(text: Column, pattern: str = LENIENT_ISO_DATE_FORMAT) -> Column:
    """Parse ``text`` with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text, pattern).cast("date")


def parse_typed_day(
    text: Column, patterns: Sequence[str] = INPUT_DATE_FORMATS
) -> Column:
    """Parse a manually entered date with the first of ``patterns`` that matches, ignoring surrounding spaces."""
    return F.coalesce(*[parse_date(F.trim(text), pattern) for pattern in patterns])


def _transform_date_string(
    text: Column, transform: Callable[[Column], Column], read_as: str, write_as: str
) -> Column:
    return F.coalesce(
        F.date_format(transform(parse_timestamp(text, read_as)), write_as), text
    )


def reformat_date(text: Column, read_as: str, write_as: str) -> Column:
    """Convert a date string to another format."""
    return _transform_date_string(text, lambda ts: ts, read_as, write_as)


def add_days(
    text: Column,
    days: int | Column,
    read_as: str = LENIENT_ISO_DATE_FORMAT,
    write_as: str = ISO_DATE_FORMAT,
) -> Column:
    """Add ``days`` to a date string, preserving any time of day."""
    return _transform_date_string(
        text, lambda ts: F.timestamp_add("DAY", F.lit(days), ts), read_as, write_as
    )


def subtract_days(
    text: Column,
    days: int | Column,
    read_as: str = LENIENT_ISO_DATE_FORMAT,
    write_as: str = ISO_DATE_FORMAT,
) -> Column:
    """Subtract ``days`` from a date string."""
    return add_days(text, -days, read_as, write_as)


def month_start(
    text: Column,
    read_as: str = LENIENT_ISO_DATE_FORMAT,
    write_as: str = ISO_DATE_FORMAT,
) -> Column:
    """Return the first day of a date string's month."""
    return _transform_date_string(
        text, lambda ts: F.trunc(ts, "month"), read_as, write_as
    )


def month_end(
    text: Column,
    read_as: str = LENIENT_ISO_DATE_FORMAT,
    write_as: str = ISO_DATE_FORMAT,
) -> Column:
    """Return the last day of a date string's month."""
    return _transform_date_string(text, F.last_day, read_as, write_as)


def date_range(
    start: Column,
    end: Column,
    read_as: str = LENIENT_ISO_DATE_FORMAT,
    write_as: str = ISO_DATE_FORMAT,
) -> Column:
    """Return all dates from the earlier to the later date string, inclusive; ``[start, end]`` if either is invalid."""
    start_date = parse_date(start, read_as)
    end_date = parse_date(end, read_as)
    dates = F.transform(
        F.sequence(F.least(start_date, end_date), F.greatest(start_date, end_date)),
        lambda d: F.date_format(d, write_as),
    )
    return F.when(start_date.isNotNull() & end_date.isNotNull(), dates).otherwise(
        F.array(start, end)
    )


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return the array of dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return F.sequence(F.lit(start_date), F.lit(end_date))


def fiscal_quarter(day: Column, start_month: int | Column = 1) -> Column:
    """Return the fiscal year, quarter and quarter bounds of ``day`` as a struct.

    The fiscal year begins in ``start_month`` and is named for the calendar year in which it begins.
    """
    if isinstance(start_month, int) and not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be from 1 to 12, not {start_month}")
    month_offset = F.pmod(F.month(day) - start_month, F.lit(12))
    quarter_start = F.add_months(F.trunc(day, "month"), -(month_offset % 3))
    return F.struct(
        (F.year(day) - (F.month(day) < start_month).cast("int")).alias("fiscal_year"),
        (F.floor(month_offset / 3) + 1).cast("int").alias("fiscal_quarter"),
        quarter_start.alias("quarter_start"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end"),
    )


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day, "EEEE")


def sunday_of(day: Column) -> Column:
    """Return the first day of the Sunday-to-Saturday week containing ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)
