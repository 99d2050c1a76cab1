"""Send HTTP requests from a DataFrame, with retries and a pluggable transport."""

from __future__ import annotations

import hashlib
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sources import forms

_RESULT_SCHEMA = (
    "attempts int, wait_seconds double, status_code int, content_type string"
)

# Emit responses in small batches to limit task memory when response bodies are large.
_RESPONSES_PER_BATCH = 256


class Response(NamedTuple):
    status_code: int | None
    content_type: str | None = None
    body: str | bytes | None = None


# Takes a request from :func:`encode_request` and the 1-based attempt number. Raises OSError on connection failure.
Transport = Callable[[Mapping[str, Any], int], Response]


@dataclass(frozen=True)
class RetryPolicy:
    """Retries connection errors and the status codes in ``statuses`` with exponential backoff."""

    max_attempts: int = 3
    first_wait: float = 1.0
    backoff: float = 2.0
    statuses: Collection[int] = (500, 502, 503, 504)
    sleep: bool = True

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def call(self, transport: Transport, request: Mapping[str, Any]) -> dict[str, Any]:
        """Send one request with retries and return the attempt count, total wait and final response fields."""
        attempts, total_wait = 0, 0.0
        while True:
            attempts += 1
            try:
                response = transport(request, attempts)
            except OSError:
                response = Response(None)
            is_retryable = (
                response.status_code is None or response.status_code in self.statuses
            )
            if not is_retryable or attempts == self.max_attempts:
                return {
                    "attempts": attempts,
                    "wait_seconds": total_wait,
                    **response._asdict(),
                }
            delay = self.first_wait * self.backoff ** (attempts - 1)
            total_wait += delay
            if self.sleep:
                time.sleep(delay)


def encode_request(request: Mapping[str, Any]) -> dict[str, Any]:
    """Prepare a request row for sending by building its final ``url``, ``headers`` dictionary and ``payload``.

    ``params``, ``headers`` and ``form_fields`` are optional per-request maps; entries with null values are dropped.
    If ``file_field`` is set, the payload is sent in a multipart form as a file named ``file_name``.
    """
    params, headers, fields = (
        {
            key: value
            for key, value in dict(request.get(name) or ()).items()
            if value is not None
        }
        for name in ("params", "headers", "form_fields")
    )
    url = request.get("url")
    payload = request.get("payload")
    if params and url:
        base_url, separator, fragment = url.partition("#")
        query = urllib.parse.urlencode(params, quote_via=urllib.parse.quote)
        url = f"{base_url}{'&' if '?' in base_url else '?'}{query}{separator}{fragment}"
    if request.get("file_field") is not None:
        content = payload.encode() if isinstance(payload, str) else payload
        headers["Content-Type"], payload = forms.encode(
            fields, request["file_field"], request["file_name"], content
        )
    return {**request, "url": url, "headers": headers, "payload": payload}


def send_requests(
    requests_df: DataFrame,
    transport: Transport,
    retry_policy: RetryPolicy,
    passthrough_columns: list[str],
    max_connections: int | None = None,
    body_type: str = "string",
) -> DataFrame:
    """Send one request per row of ``requests_df``, using at most ``max_connections`` concurrent tasks.

    Returns ``passthrough_columns`` plus attempts, wait_seconds and the final response, whose status is null after a
    connection error. Requests are resent each time the result is evaluated, so write it once and read it back.
    """
    result_schema = StructType.fromDDL(f"{_RESULT_SCHEMA}, body {body_type}")
    schema = StructType(
        requests_df.select(*passthrough_columns).schema.fields + result_schema.fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                rows = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                results = [
                    row | retry_policy.call(transport, encode_request(row))
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    partitioned_df = (
        requests_df.repartition(max_connections, "request_id")
        if max_connections
        else requests_df
    )
    return partitioned_df.mapInArrow(send_batches, schema)


@dataclass(frozen=True)
class HttpTransport:
    """Sends a request's ``http_method``, ``url``, ``headers``, ``payload`` and ``idempotency_key`` over the network.

    The transport's ``headers`` are defaults that per-request headers override. The payload may be text or bytes.
    Response bodies are decoded to text unless ``raw`` is set, e.g. for downloads.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 60.0
    raw: bool = False

    def __call__(self, request: Mapping[str, Any], attempt: int) -> Response:
        if not request["url"].lower().startswith(("http://", "https://")):
            raise ConnectionError("only http and https addresses are called")
        headers = {**self.headers, **request.get("headers", {})}
        if request.get("idempotency_key"):
            headers["Idempotency-Key"] = request["idempotency_key"]
        payload = request.get("payload")
        data = payload.encode() if isinstance(payload, str) else payload
        try:
            http_request = urllib.request.Request(
                request["url"], data, headers, method=request["http_method"]
            )
            try:
                response = urllib.request.urlopen(http_request, timeout=self.timeout)
            except urllib.error.HTTPError as error_response:
                response = error_response
            with response:
                body = response.read()
                if not self.raw:
                    body = body.decode(
                        response.headers.get_content_charset("utf-8"), "replace"
                    )
                return Response(
                    response.status, response.headers.get("Content-Type"), body
                )
        except (http.client.HTTPException, LookupError, ValueError) as error:
            raise ConnectionError(str(error)) from error


def build_replay_requests(call_log_df: DataFrame, max_attempts: int) -> DataFrame:
    """Aggregate a call log into one row per request for use with :func:`replay_transport`.

    Each row has the URL and payload of the request's first call, and its first ``max_attempts`` recorded responses.
    """
    attempt = F.row_number().over(Window.partitionBy("request_id").orderBy("call_id"))
    attempts_df = call_log_df.withColumn("attempt", attempt).where(
        F.col("attempt") <= max_attempts
    )
    return attempts_df.groupBy("request_id").agg(
        F.min_by("url", "attempt").alias("url"),
        F.min_by("payload", "attempt").alias("payload"),
        F.sort_array(F.collect_list(F.struct("attempt", *Response._fields))).alias(
            "recorded"
        ),
    )


def replay_transport(request: Mapping[str, Any], attempt: int) -> Response:
    """Return the recorded response for this attempt, for testing a job or retry policy offline."""
    responses = request["recorded"]
    if attempt > len(responses) or responses[attempt - 1]["status_code"] is None:
        raise ConnectionError("no reply was recorded for this attempt")
    return Response(*(responses[attempt - 1][name] for name in Response._fields))


def echo_transport(request: Mapping[str, Any], attempt: int) -> Response:
    """Decode a multipart upload as a server would and return a JSON summary of it, for offline testing."""
    fields, files = forms.decode(request["headers"]["Content-Type"], request["payload"])
    received = {
        "params": dict(
            urllib.parse.parse_qsl(
                urllib.parse.urlsplit(request["url"]).query, keep_blank_values=True
            )
        ),
        "headers": request["headers"],
        "fields": fields,
        "files": {
            field_name: {
                "name": name,
                "bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
            }
            for field_name, (name, content) in files.items()
        },
    }
    return Response(200, "application/json", json.dumps(received))


ECHO_SCHEMA = """
    params map<string, string>, headers map<string, string>, fields map<string, string>,
    files map<string, struct<name: string, bytes: bigint, sha256: string>>"""
