"""Hourly sync job: standardize one day's rows and overwrite the targets, so that reruns are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemill.errors import SourceUnavailable
from tidemill.functions.clock import to_utc
from tidemill.functions.paths import dated_prefix
from tidemill.jobs.delivery import Destinations, Extract, LoadReport, deliver
from tidemill.operators import cleaning
from tidemill.operators.inventory import list_objects, measure
from tidemill.scratch import materialized
from tidemill.sources.datasets import get_schema
from tidemill.sources.delimited import ABSENT, read_by_header
from tidemill.sources.jdbc import DatabaseTable

log = logging.getLogger(__name__)

LANDING_ROOT = "source/data/"
# Default for missing values, by column.
COLUMN_DEFAULTS = {"numeric_col": 0, "string_col": "", "date_col": "1970-01-01"}

# A JDBC table, or a callable that returns a DataFrame, such as a catalog table's ``read``. Both raise
# ``SourceUnavailable`` if the source cannot be read.
Source = DatabaseTable | Callable[[], DataFrame]


def standardize(df: DataFrame) -> DataFrame:
    """Fill in defaults, parse ``date_col``, derive ``calculated_value``, and drop rows without a status."""
    return (
        df.transform(cleaning.fill_by_name, COLUMN_DEFAULTS)
        .transform(cleaning.coerce_dates, "date_col")
        .transform(cleaning.add_sum, "calculated_value", "value_a", "value_b")
        .transform(cleaning.require_value, "status")
        .drop(ABSENT)
    )


def read_landing_files(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Read records from landing files, matching header names regardless of case, spacing and order."""
    return read_by_header(
        files_df, get_schema("sync_source"), keep, normalize=True, list_absent=True
    )


def extract_day(run_date: date, database: Source, objects_df: DataFrame) -> Extract:
    """Extract one day's rows from the database, falling back to the landing files if it is unavailable.

    An empty result from the database does not trigger the fallback.
    """
    try:
        df = cleaning.normalize_names(_read_database_day(database, run_date))
    except SourceUnavailable as error:
        log.warning("falling back to the dropped files: %s", error)
        files_df = list_objects(objects_df, dated_prefix(LANDING_ROOT, run_date))
        file_count, total_bytes = measure(files_df)
        if not file_count:
            raise SourceUnavailable(
                f"the database is unavailable and no files were dropped for {run_date}"
            ) from error
        return Extract(
            run_date, "files", read_landing_files(files_df), file_count, total_bytes
        )
    return Extract(
        run_date,
        "database",
        cleaning.null_missing(cleaning.on_day(df, "date_column", run_date)),
    )


def _read_database_day(database: Source, run_date: date) -> DataFrame:
    if not isinstance(database, DatabaseTable):
        return database()
    table_df = database.read()
    source_names = dict(
        zip(cleaning.normalize_names(table_df).columns, table_df.columns)
    )
    return database.read_days(
        source_names["date_column"],
        run_date,
        run_date,
        split_by=source_names["date_column"],
    )


def run_sync(
    run_date: date,
    database: Source,
    objects_df: DataFrame,
    destinations: Destinations,
    now: datetime | None = None,
) -> LoadReport:
    """Sync one day. The source is read once, so row counts stay consistent even if it changes during the run."""
    extract = extract_day(run_date, database, objects_df)
    folder = dated_prefix(destinations.export_root, run_date)
    source_metrics = Observation()
    with materialized(
        standardize(extract.rows.observe(source_metrics, F.count("*").alias("rows")))
    ) as standardized_df:
        return deliver(
            standardized_df,
            source_metrics.get.get("rows", 0),
            extract,
            destinations,
            folder,
            to_utc(now),
        )
