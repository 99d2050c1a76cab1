"""Predefined pipelines that run the jobs and operators on the platform's tables.

Each plan takes ``(spark, data_dir)``, returns a DataFrame, and writes only to new tables and directories under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent queries in plain DuckDB SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans import (
    alerts,
    api,
    backups,
    history,
    loads,
    metrics,
    reports,
    settings,
)

Plan = Callable[[SparkSession, str], DataFrame]
