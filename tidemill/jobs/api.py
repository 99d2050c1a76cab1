"""Fetch from and publish to APIs, and upsert the records they return into a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions import documents
from tidemill.scratch import IntermediateResults, materialized
from tidemill.session import run_concurrently
from tidemill.sources.http import RetryPolicy, Transport, send_requests
from tidemill.sources.tables import Table

DEFAULT_RETRY = RetryPolicy()

# Receipts are committed in batches. These set the minimum batch count and the approximate target batch size.
MIN_UPLOAD_BATCHES = 3
UPLOADS_PER_BATCH = 100_000


def fetch(
    requests_df: DataFrame,
    transport: Transport,
    responses_table: Table,
    retry: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
    body_type: str = "string",
) -> DataFrame:
    """GET the ``url`` of each ``request_id`` and overwrite ``responses_table``. Failed requests are also recorded.

    A request may have its own ``headers`` and query ``params``, as maps. For downloads, pass a transport that
    returns bytes and set ``body_type`` to "binary".
    """
    get_requests_df = requests_df.withColumn("http_method", F.lit("GET"))
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), "connection_error")
        .when(status < 400, "ok")
        .otherwise("http_error")
    )
    responses_df = send_requests(
        get_requests_df, transport, retry, ["request_id", "url"], connections, body_type
    )
    return responses_table.replace(responses_df.withColumn("outcome", outcome))


def publish(
    uploads_df: DataFrame,
    transport: Transport,
    receipts_table: Table,
    retry: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """POST the ``payload`` of each ``request_id`` that has no receipt yet, and return all receipts.

    Receipts are committed per batch, so a restart resends at most one batch. Every attempt includes the request ID
    as ``idempotency_key`` so that the endpoint can deduplicate. Null payloads are never sent. A request may
    have its own ``headers`` and query ``params``, as maps.
    """
    passthrough_columns = ["request_id", "url", "payload_bytes"]

    def send_batch(batch_df: DataFrame) -> DataFrame:
        sent_df = send_requests(
            batch_df.filter(F.col("payload").isNotNull()),
            transport,
            retry,
            passthrough_columns,
            connections,
        )
        skipped_df = batch_df.filter(F.col("payload").isNull()).select(
            *passthrough_columns, F.lit(0), F.lit(None), F.lit("no_payload")
        )
        return sent_df.select(
            *passthrough_columns, "attempts", "status_code", _delivery_outcome()
        ).union(skipped_df)

    with_size_df = uploads_df.withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")
    )
    return _post_in_batches(
        with_size_df,
        "request_id",
        F.col("request_id").cast("string"),
        send_batch,
        receipts_table,
    )


def upload_files(
    files_df: DataFrame,
    transport: Transport,
    receipts_table: Table,
    url: str,
    field_name: str = "file",
    retry: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """POST each listed file that has no receipt yet as a multipart form, and return all receipts.

    The file name is the last segment of ``object_name``. A file may have its own ``headers``, query ``params`` and
    ``form_fields``, as maps. Files with null ``content`` are marked "missing_file" and not sent. Each receipt includes
    the response ``body``. Restarts behave as in :func:`publish`.
    """

    def send_batch(batch_df: DataFrame) -> DataFrame:
        sent_df = send_requests(
            batch_df.filter(F.col("payload").isNotNull()),
            transport,
            retry,
            ["object_name"],
            connections,
        )
        missing_df = batch_df.filter(F.col("payload").isNull())
        skipped_df = missing_df.select(
            "object_name", F.lit("missing_file"), F.lit(0), F.lit(None), F.lit(None)
        )
        return sent_df.select(
            "object_name", _delivery_outcome(), "attempts", "status_code", "body"
        ).union(skipped_df)

    form_columns = {
        "url": F.lit(url),
        "file_field": F.lit(field_name),
        "file_name": F.substring_index("object_name", "/", -1),
        "payload": F.col("content").cast("binary"),
    }
    uploads_df = files_df.withColumns(form_columns).drop("content")
    return _post_in_batches(
        uploads_df,
        "object_name",
        F.sha2("object_name", 256),
        send_batch,
        receipts_table,
    )


def _delivery_outcome() -> Column:
    return (
        F.when(F.col("status_code") < 400, "delivered")
        .otherwise("failed")
        .alias("outcome")
    )


def _post_in_batches(
    uploads_df: DataFrame,
    key: str,
    idempotency_key: Column,
    send_batch: Callable[[DataFrame], DataFrame],
    receipts_table: Table,
) -> DataFrame:
    if receipts_table.exists():
        uploads_df = uploads_df.join(receipts_table.read(), key, "left_anti")
    num_batches = max(MIN_UPLOAD_BATCHES, uploads_df.count() // UPLOADS_PER_BATCH)
    requests_df = uploads_df.withColumns(
        {"http_method": F.lit("POST"), "idempotency_key": idempotency_key}
    )
    with IntermediateResults(receipts_table.spark) as intermediates:
        pending_df = intermediates.store(
            requests_df.withColumn(
                "slice", F.pmod(F.xxhash64(key), F.lit(num_batches))
            ),
            partition_by="slice",
        )
        for batch_id in range(num_batches):
            receipts_table.append(
                send_batch(pending_df.filter(F.col("slice") == batch_id))
            )
    return receipts_table.read()


def upsert_records(
    calls_df: DataFrame,
    records_table: Table,
    quarantine_table: Table,
    path: str = "$.data.records",
) -> DataFrame:
    """Upsert the records at ``path`` in successful JSON responses into ``records_table``, keeping the latest per ID.

    ``versions`` counts how often a record was seen. Responses with a JSON content type but a malformed body go to
    ``quarantine_table``. Loads are idempotent: their order, size and overlap do not affect the result. To ensure this,
    each load logs its calls in ``<records_table>_calls`` under a load number, which counts as committed only once it
    appears in the records' ``load`` column.
    """
    processed_calls_table = records_table.namespace.table(
        f"{records_table.short_name}_calls"
    )
    last_load_number = _get_last_load_number(records_table)
    if processed_calls_table.exists():
        calls_df = calls_df.join(
            processed_calls_table.read().filter(F.col("load") <= last_load_number),
            "call_id",
            "left_anti",
        )
    is_successful = (F.col("http_method") == "GET") & (F.col("status_code") == 200)
    parsed_df = calls_df.filter(
        is_successful & documents.is_json_content_type(F.col("content_type"))
    ).select(
        "call_id",
        "called_at",
        "body",
        documents.parse_json(F.col("body")).alias("document"),
    )
    load_number = F.lit(last_load_number + 1).alias("load")
    is_malformed = F.col("document").isNull()
    with materialized(
        parsed_df.withColumn("body", F.when(is_malformed, F.col("body")))
    ) as responses_df:
        if records_table.exists() and responses_df.isEmpty():
            return records_table.read()
        versions_df = _extract_record_versions(responses_df, path)
        latest_version = F.max(
            F.struct("called_at", "call_id", "position", "state", "amount")
        ).alias("newest")
        merged_df = (
            records_table.read_or_empty(versions_df)
            .drop("load")
            .unionByName(versions_df)
            .groupBy("record_id")
            .agg(latest_version, F.sum("versions").alias("versions"))
            .select("record_id", "newest.*", "versions", load_number)
        )
        malformed_df = responses_df.filter(is_malformed).drop("document")
        malformed_df = malformed_df.join(
            quarantine_table.read_or_empty(malformed_df).select("call_id"),
            "call_id",
            "left_anti",
        )
        writes = [
            lambda: records_table.stage(merged_df),
            lambda: quarantine_table.append(malformed_df),
            lambda: processed_calls_table.replace_partitions(
                responses_df.select("call_id", load_number), "load"
            ),
        ]
        staged = run_concurrently(records_table.spark, writes)[0]
    records_table.publish(staged)
    return staged.rows


def _get_last_load_number(records_table: Table) -> int:
    """Return the last committed load number, or 0 if there is none. Every row has the same value."""
    row = records_table.read().first() if records_table.exists() else None
    return row.asDict().get("load", 0) if row else 0


def _extract_record_versions(responses_df: DataFrame, path: str) -> DataFrame:
    """Explode the array at ``path`` into one row per element that has an integer ID."""
    records_array = documents.get_variant_array(F.col("document"), path)
    exploded_df = responses_df.select(
        "*", F.posexplode(records_array).alias("position", "element")
    )
    return exploded_df.select(
        documents.integer_at(F.col("element"), "$.id").alias("record_id"),
        "called_at",
        "call_id",
        "position",
        documents.string_at(F.col("element"), "$.state").alias("state"),
        documents.number_at(F.col("element"), "$.amount").alias("amount"),
        F.lit(1).cast("bigint").alias("versions"),
    ).filter(F.col("record_id").isNotNull())
