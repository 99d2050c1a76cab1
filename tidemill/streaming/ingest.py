"""Streaming ingestion of the sync job's landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.jobs import sync
from tidemill.operators.inventory import list_objects
from tidemill.session import run_concurrently
from tidemill.sources.delimited import header_problem, with_header
from tidemill.sources.tables import Table
from tidemill.streaming.feeds import scheduled, write_batch


def ingest_dropped_files(
    objects: DataFrame,
    target: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Standardize each sync file once, however late it arrives, and append its records to ``target``.

    ``objects`` is a stream of bucket objects, e.g. from :func:`tidemill.sources.buckets.watch_objects`. Output records
    include the ``object_name`` and ``batch`` columns. Files whose header cannot be mapped to the schema are recorded
    with a ``reason`` in the quarantine table ``<target>_set_aside`` and do not fail the stream.
    """
    quarantine_table = target.namespace.table(f"{target.short_name}_set_aside")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = with_header(batch_df).withColumn(
            "reason", header_problem(F.col("header"))
        )
        records_df = sync.standardize(
            sync.read_landing_files(
                files_df.filter("reason IS NULL"), keep=["object_name"]
            )
        )
        rejected_df = files_df.filter("reason IS NOT NULL").select(
            "object_name", "reason"
        )
        writes = [
            lambda: write_batch(target, records_df, batch_id),
            lambda: write_batch(quarantine_table, rejected_df, batch_id),
        ]
        run_concurrently(target.spark, writes)

    return scheduled(
        list_objects(objects, sync.LANDING_ROOT).writeStream.foreachBatch(
            process_batch
        ),
        checkpoint,
        trigger_interval,
    ).start()
