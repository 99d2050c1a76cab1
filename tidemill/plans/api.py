"""Plans that replay API jobs against recorded HTTP calls and validate the recorded responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import documents
from tidemill.functions.clock import to_utc
from tidemill.functions.paths import folder_of
from tidemill.functions.values import is_true
from tidemill.jobs import api
from tidemill.operators import responses
from tidemill.operators.responses import PathCheck, PatternCheck
from tidemill.sources.datasets import load
from tidemill.sources.http import (
    ECHO_SCHEMA,
    RetryPolicy,
    echo_transport,
    build_replay_requests,
    replay_transport,
)
from tidemill.sources.tables import Namespace

# Replays record backoff delays without actually sleeping.
REPLAY_RETRY_POLICY = RetryPolicy(sleep=False)

CONTENT_CHECKS = {
    "pattern_found": PatternCheck("batch [0-9]+ completed"),
    "status_ready": PathCheck("$.status", "ready"),
    "has_next": PathCheck("$.next"),
    "any_held": PathCheck("$.data.records[*].state", "held"),
}


def _load_recorded_requests(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    calls_df = load(spark, data_dir, "http_calls").filter(
        F.col("http_method") == method
    )
    return build_replay_requests(calls_df, REPLAY_RETRY_POLICY.max_attempts)


def api_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded GET request with retries and return the stored responses."""
    responses_table = Namespace.scratch(spark, "api").table("replies")
    responses_df = api.fetch(
        _load_recorded_requests(spark, data_dir, "GET"),
        replay_transport,
        responses_table,
        REPLAY_RETRY_POLICY,
    )
    return responses_df.withColumn("wait_seconds", F.col("wait_seconds").cast("int"))


def api_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded POST request with retries and return the stored delivery receipts."""
    receipts_table = Namespace.scratch(spark, "api").table("receipts")
    return api.publish(
        _load_recorded_requests(spark, data_dir, "POST"),
        replay_transport,
        receipts_table,
        REPLAY_RETRY_POLICY,
    )


def api_file_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload every file in the bucket to an echo endpoint and return the request details it received."""
    request_columns = {
        "params": F.create_map(F.lit("folder"), folder_of(F.col("object_name"))),
        "headers": F.create_map(
            F.lit("X-Declared-Size"), F.col("size_bytes").cast("string")
        ),
        "form_fields": F.create_map(F.lit("source_type"), "content_type"),
    }
    files_df = load(spark, data_dir, "bucket_objects").withColumns(request_columns)
    receipts_table = Namespace.scratch(spark, "api").table("receipts")
    receipts_df = api.upload_files(
        files_df,
        echo_transport,
        receipts_table,
        "https://ledger.invalid/v1/files",
        retry=REPLAY_RETRY_POLICY,
    )
    return receipts_df.withColumn("echo", F.from_json("body", ECHO_SCHEMA)).selectExpr(
        "object_name",
        "outcome",
        "status_code",
        "echo.params.folder AS folder",
        "echo.files.file.name AS file_name",
        "echo.fields.source_type AS source_type",
        "bigint(echo.headers['X-Declared-Size']) AS declared_size",
        "echo.files.file.bytes AS file_bytes",
        "echo.files.file.sha256 AS sha256",
    )


def response_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response has status 200 and extract the error detail from error responses."""
    checked_df = responses.check_status(load(spark, data_dir, "http_calls"))
    return checked_df.select("call_id", "status_code", "passed", "error_detail")


def response_content_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one regex check and three JSON path checks on every response."""
    checked_df = responses.check_content(
        load(spark, data_dir, "http_calls"), CONTENT_CHECKS
    )
    return checked_df.select("call_id", *CONTENT_CHECKS)


def no_negative_amounts(selection: Column) -> Column:
    """Check that ``selection`` is an array in which every element has a non-negative amount."""
    return F.forall(
        documents.get_variant_array(selection),
        lambda record: is_true(documents.number_at(record, "$.amount") >= 0),
    )


def response_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from successful responses and validate their amounts, keeping non-JSON bodies as text."""
    successful_df = load(spark, data_dir, "http_calls").filter(
        F.col("status_code") < 400
    )
    return responses.extract_content(
        successful_df, "$.data.records", no_negative_amounts
    ).select(
        "call_id",
        "kind",
        "body_text",
        F.array_size(documents.get_variant_array(F.col("selection"))).alias(
            "record_count"
        ),
        documents.string_at(F.col("selection"), "$[0].state").alias("first_state"),
        "passed",
    )


def api_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records returned before March 2024, then upsert the later ones."""
    calls_df = load(spark, data_dir, "http_calls")
    namespace = Namespace.scratch(spark, "api")
    is_before_cutoff = F.col("called_at") < to_utc(date(2024, 3, 1))
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        records_df = api.upsert_records(
            calls_df.filter(batch_filter),
            namespace.table("records"),
            namespace.table("unreadable_replies"),
        )
    return records_df.select(
        "record_id", "state", "amount", "call_id", "called_at", "versions"
    )
