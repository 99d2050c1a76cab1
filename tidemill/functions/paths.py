"""Helpers for object names, prefixes and storage URIs."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tidemill.functions.values import parse_as


def dated_prefix(root: str, day: date) -> str:
    """Return the prefix ``root/YYYY/MM/DD/``."""
    return f"{root.rstrip('/')}/{day.year:04}/{day.month:02}/{day.day:02}/"


def dated_prefix_column(root: str, day: Column) -> Column:
    """Return the prefix ``root/YYYY/MM/DD/`` for each ``day``."""
    return F.concat(F.lit(root.rstrip("/")), F.date_format(day, "/yyyy/MM/dd/"))


def parse_path_date(name: Column, root: str) -> Column:
    """Extract the date from an object name under ``root/YYYY/MM/DD/``; null for any other name or an invalid date."""
    pattern = rf"\A{re.escape(root.rstrip('/'))}/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/"
    return parse_as(
        F.translate(F.regexp_extract(name, pattern, 1), "/", "-"), DateType()
    )


def folder_of(name: Column) -> Column:
    """Return ``name`` up to and including its last slash, or an empty string if it has none."""
    return F.left(name, F.length(name) - F.length(F.substring_index(name, "/", -1)))


def folders_above(name: Column) -> Column:
    """Return every prefix of ``name`` that ends in a slash, shortest first."""
    parts = F.split(name, "/", -1)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda _, depth: F.concat(
            F.array_join(F.slice(parts, 1, depth + 1), "/"), F.lit("/")
        ),
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def object_uri(bucket: Column, path: Column, scheme: str = "gs://") -> Column:
    """Build the URI of ``path`` in ``bucket``. The bucket may include the scheme, and the path one leading slash."""
    return F.concat(
        F.lit(scheme),
        _strip_prefix(bucket, scheme),
        F.lit("/"),
        _strip_prefix(path, "/"),
    )
