"""Test API requests and response validation. All responses are mocked, so no test uses the network."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from email import message_from_bytes
from email.message import Message

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import time_at, bucket, collect_sorted_rows, table
from tidemill.functions import documents
from tidemill.jobs import api
from tidemill.operators import responses
from tidemill.operators.frames import create_summary_df
from tidemill.operators.responses import PathCheck, PatternCheck
from tidemill.plans.api import no_negative_amounts
from tidemill.sources import http
from tidemill.sources.http import Response, RetryPolicy
from tidemill.sources.tables import Table

NO_SLEEP_RETRY = RetryPolicy(sleep=False)


def make_responses_df(spark, *bodies, status_code=200):
    defaults = dict(
        http_method="GET", status_code=status_code, content_type="Application/JSON; v=1"
    )
    return table(
        spark,
        "http_calls",
        [
            defaults | dict(call_id=n, called_at=time_at(n), body=b)
            for n, b in enumerate(bodies)
        ],
    )


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(http.time, "sleep", delays.append)
    result = RetryPolicy(
        max_attempts=4, first_wait=0.5, backoff=3, statuses=[429]
    ).call(lambda *_: Response(429), {})
    assert (result["attempts"], result["wait_seconds"], delays) == (
        4,
        6.5,
        [0.5, 1.5, 4.5],
    )


def test_fetch_continues_after_failed_request(spark, store):
    statuses_by_request = {
        1: [503, None, 200, 500],
        2: [404, 200],
        3: [500],
        4: [502, 502, 504, 200],
        5: [301],
    }
    calls = [
        dict(call_id=10 * n + r, request_id=r, url=f"u{n}", status_code=s)
        for r in statuses_by_request
        for n, s in enumerate(statuses_by_request[r])
    ]
    requests_df = http.build_replay_requests(table(spark, "http_calls", calls), 3)
    responses_df = api.fetch(
        requests_df,
        http.replay_transport,
        store.table("replies"),
        NO_SLEEP_RETRY,
        connections=2,
    )
    assert collect_sorted_rows(responses_df.drop("content_type", "body")) == [
        (1, "u0", 3, 3.0, 200, "ok"),
        (2, "u0", 1, 0.0, 404, "http_error"),
        (3, "u0", 3, 3.0, None, "connection_error"),
        (4, "u0", 3, 3.0, 504, "http_error"),
        (5, "u0", 1, 0.0, 301, "ok"),
    ]


def test_fetch_preserves_binary_body(spark, store):
    requests_df = create_summary_df(spark, [(1, "u")], "request_id long, url string")
    responses_df = api.fetch(
        requests_df,
        lambda *_: Response(200, None, b"\xff\x00"),
        store.table("files"),
        body_type="binary",
    )
    assert collect_sorted_rows(responses_df, "body") == [(b"\xff\x00",)]


def test_publish_rerun_skips_uploads_with_receipts(spark, store, tmp_path):
    request_log = tmp_path / "sent"

    def transport(request, attempt):
        with request_log.open("a") as log_file:
            log_file.write(request["idempotency_key"] + "\n")
        return Response(503 if attempt == 1 else 201)

    uploads_df = create_summary_df(
        spark,
        [(1, "u", "é"), (2, "u", None), (3, "u", "")],
        "request_id long, url string, payload string",
    )
    api.publish(
        uploads_df.where("request_id < 3"),
        transport,
        store.table("receipts"),
        NO_SLEEP_RETRY,
    )
    assert collect_sorted_rows(
        api.publish(uploads_df, transport, store.table("receipts"), NO_SLEEP_RETRY)
    ) == [
        (1, "u", 2, 2, 201, "delivered"),
        (2, "u", None, 0, None, "no_payload"),
        (3, "u", 0, 2, 201, "delivered"),
    ]
    assert sorted(request_log.read_text().split()) == ["1", "1", "3", "3"]


def test_interrupted_publish_keeps_receipts_of_completed_batches(
    spark, store, monkeypatch
):
    uploads_df = spark.range(60).selectExpr(
        "id AS request_id", "'u' AS url", "'' AS payload"
    )
    receipts_table = store.table("r")
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "append",
            lambda target, df: (
                1 / 0 if target.exists() else original_append(target, df)
            ),
        )
        api.publish(uploads_df, lambda *_: Response(201), receipts_table)
    assert 0 < (first_run_count := receipts_table.count()) < 60
    status_counts_df = (
        api.publish(uploads_df, lambda *_: Response(202), receipts_table)
        .groupBy("status_code")
        .count()
    )
    assert collect_sorted_rows(status_counts_df) == [
        (201, first_run_count),
        (202, 60 - first_run_count),
    ]


def test_fetch_applies_per_request_headers_and_query_params(spark, store):
    rows = [
        (1, "https://api.invalid/?a=1#top", {"q": "é &", "none": None}, {"X-Id": "7"}),
        (2, "u", None, None),
    ]
    schema = "request_id long, url string, params map<string, string>, headers map<string, string>"
    requests_df = create_summary_df(spark, rows, schema)
    responses_df = api.fetch(
        requests_df,
        lambda request, _: Response(
            200, None, f"{request['url']} {request['headers']}"
        ),
        store.table("r"),
    )
    assert collect_sorted_rows(responses_df, "body") == [
        ("https://api.invalid/?a=1&q=%C3%A9%20%26#top {'X-Id': '7'}",),
        ("u {}",),
    ]


def test_multipart_form_is_parseable_by_stdlib():
    request = http.encode_request(
        dict(
            file_field="doc",
            file_name="a b.csv",
            payload=b"\xff\r\n--\n",
            form_fields=[("k", "é")],
        )
    )
    form = message_from_bytes(
        f"Content-Type: {request['headers']['Content-Type']}\r\n\r\n".encode()
        + request["payload"]
    )
    parts = [
        (part.get_filename(), part.get_payload(decode=True))
        for part in form.get_payload()
    ]
    assert parts == [(None, "é".encode()), ("a b.csv", b"\xff\r\n--\n")]


def test_upload_retries_full_file_and_continues_after_failures(spark, store):
    def flaky_transport(request, attempt):
        return (
            Response(503)
            if attempt == 1 or request["file_name"] == "down"
            else http.echo_transport(request, attempt)
        )

    special_char_name = 'a "b"\r\n%22\\ 雾.csv'
    files_df = bucket(
        spark,
        {f"in/{special_char_name}": "é\r\n", "down": "x", "empty": "", "gone": None},
    )
    receipts_df = api.upload_files(
        files_df,
        flaky_transport,
        store.table("receipts"),
        "https://api.invalid/",
        "doc",
        NO_SLEEP_RETRY,
    )
    echoed_df = receipts_df.withColumn(
        "file", F.from_json("body", http.ECHO_SCHEMA)["files"]["doc"]
    )
    assert collect_sorted_rows(
        echoed_df, "outcome", "attempts", "file.name", "file.bytes"
    ) == [
        ("delivered", 2, special_char_name, 4),
        ("delivered", 2, "empty", 0),
        ("failed", 3, None, None),
        ("missing_file", 0, None, None),
    ]


def test_oversized_json_raises_instead_of_returning_null(spark):
    body = F.concat(
        F.lit('{"status": "ready", "x": "'),
        F.repeat(F.col("id").cast("string"), 20_100_000),
        F.lit('"}'),
    )
    with pytest.raises(Exception, match="too large to parse"):
        spark.range(1).select(documents.parse_json(body).isNull()).collect()


def test_http_transport_converts_http_errors_to_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (
            request.method,
            request.data,
            request.get_header("Idempotency-key"),
        ) == ("POST", b"x", "7")
        headers = Message()
        headers["Content-Type"] = "text/plain; charset=latin-1"
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", headers, io.BytesIO(b"occup\xe9")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = dict(
        url="https://api.invalid/", http_method="POST", payload="x", idempotency_key="7"
    )
    assert http.HttpTransport()(request, 1) == Response(
        503, "text/plain; charset=latin-1", "occupé"
    )
    with pytest.raises(ConnectionError):
        http.HttpTransport()(request | dict(url="file:///etc/hostname"), 1)


def test_check_status_extracts_error_details(spark):
    failed_df = make_responses_df(
        spark,
        '{"error": "a\\nb"}',
        '{"error": 5}',
        '["error"]',
        '{"error": "cut',
        "é" * 300,
        "",
        status_code=500,
    )
    details = [
        row[1]
        for row in collect_sorted_rows(
            responses.check_status(failed_df), "call_id", "error_detail"
        )
    ]
    assert details == ["a\nb", None, None, '{"error": "cut', "é" * 200, None]
    assert collect_sorted_rows(
        responses.check_status(
            make_responses_df(spark, "x", status_code=202), [200, 202]
        ),
        "passed",
    ) == [(True,)]


def test_check_content_applies_regex_and_json_path_checks(spark):
    checks = {
        "pattern": PatternCheck("batch [0-9]+"),
        "present": PathCheck("$.a"),
        "number": PathCheck("$.a", 1),
        "flag": PathCheck("$.a", True),
        "nested": PathCheck("$.b[*].c[*]", "x"),
    }
    bodies = [
        '{"a": null}',
        '{"a": 1.0, "b": [3, {"c": ["y", "x"]}]}',
        '{"a": "1"}',
        '{"a": true}',
        '{"a": 1,\nbatch 7',
        None,
    ]
    rows = collect_sorted_rows(
        responses.check_content(make_responses_df(spark, *bodies), checks),
        "call_id",
        *checks,
    )
    passed_checks = [
        [name for name, result in zip(checks, row[1:]) if result is not False]
        for row in rows
    ]
    assert passed_checks == [
        ["present"],
        ["present", "number", "nested"],
        ["present"],
        ["present", "flag"],
        ["pattern"],
        [],
    ]


def test_failed_check_flags_row_or_raises_in_strict_mode(spark):
    responses_df = make_responses_df(
        spark,
        '{"r": []}',
        '{"r": [{"amount": 0}, {"amount": "1"}]}',
        '{"r": 1}',
        "plain",
    )
    checked_df = responses.extract_content(responses_df, "$.r", no_negative_amounts)
    assert collect_sorted_rows(checked_df, "call_id", "passed", "body_text") == [
        (0, True, None),
        (1, False, None),
        (2, False, None),
        (3, None, "plain"),
    ]
    assert (
        responses.extract_content(
            responses_df.where("call_id IN (0, 3)"),
            "$.r",
            no_negative_amounts,
            strict=True,
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="failed its check"):
        responses.extract_content(
            responses_df, "$.r", no_negative_amounts, strict=True
        ).count()


def test_extract_content_accepts_pandas_udf_check(spark):
    @F.pandas_udf("boolean")
    def is_short(texts: pd.Series) -> pd.Series:
        return texts.str.len() < 4

    checked_df = responses.extract_content(
        make_responses_df(spark, "[1]", "[1, 2]"),
        check=lambda selection: is_short(F.to_json(selection)),
    )
    assert collect_sorted_rows(checked_df, "call_id", "passed") == [
        (0, True),
        (1, False),
    ]


def test_upsert_records_is_idempotent_and_order_independent(spark, store):
    def make_body(*records) -> str:
        return json.dumps({"data": {"records": records}})

    older_body = make_body(
        dict(id=1, state="a", amount=1),
        dict(id=2, state="a", amount=2),
        dict(id="3"),
        dict(id=4.5),
        5,
    )
    calls_df = make_responses_df(
        spark,
        older_body,
        make_body(dict(id=1, state="z"), dict(id=1, state=7, amount="9")),
        older_body[:-1],
    )
    tables = store.table("records"), store.table("unreadable")
    for predicate in ("call_id > 0", "call_id > 0", "call_id < 2"):
        records_df = api.upsert_records(calls_df.where(predicate), *tables)
    assert collect_sorted_rows(
        records_df, "record_id", "state", "amount", "call_id", "versions"
    ) == [
        (1, None, None, 1, 3),
        (2, "a", 2.0, 0, 1),
    ]
    assert collect_sorted_rows(tables[1].read(), "call_id", "body") == [
        (2, older_body[:-1])
    ]
