"""Generate a copy of the platform tables with edge-case values injected. All values are synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidemill.sources.datasets import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "metric_samples": "metric deployment environment instance ts received_at",
    "bucket_objects": "object_name size_bytes created_at",
    "etl_source": "id",
    "source_changes": "change_seq",
    "sync_source": "id",
    "dags": "dag_id",
    "dag_runs": "id dag_id execution_date",
    "task_instances": "dag_id run_id task_id",
    "task_events": "event_id event_time logged_at",
    "variable_defs": "entry_id revision",
    "connection_defs": "entry_id revision",
    "pools": "entry_id",
    "http_calls": "call_id request_id http_method url called_at",
}
TABLES_ALLOWING_DUPLICATES = (
    "metric_samples",
    "source_changes",
    "sync_source",
    "task_instances",
    "task_events",
)
# Rows that share one of these keys must remain exact duplicates.
DUPLICATE_KEY_COLUMNS = {"source_changes": "change_seq", "task_events": "event_id"}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "NULL",
    "a,b",
    '"',
    "a\r\nb",
    "\\",
    "é",
    "￮",
    "🚚",
    "x\n",
]
EDGE_CASE_NUMBERS = [math.nan, 0.0, -0.0, -1.5, 1e-9, 1e9]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, month, day, tzinfo=timezone.utc) + timedelta(microseconds=offset)
    for month, day in ((2, 15), (2, 29), (3, 1), (3, 15))
    for offset in (-1, 0, 1)
]
RAW_DATE_STRINGS = [
    "2024-2-9",
    " 2/9/2024 ",
    "2024-02-30",
    "13/1/2024",
    "2024-02-09x",
    "1582-10-10",
    "0001-1-31",
    *EDGE_CASE_STRINGS,
]
JSON_RECORDS = [
    None,
    3,
    {},
    {"id": "1"},
    {"id": 1.5},
    {"id": -1, "state": 1, "amount": "2"},
    {"id": 1, "state": "held", "amount": 0},
]
JSON_DOCUMENTS = [
    "",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "{} {}",
    '{"status": "ready"} x',
    '{"error": {"a": 1}}',
    '{"error": ""}',
]
JSON_DOCUMENTS += [
    json.dumps({"next": None, "data": {"records": records}})
    for records in (JSON_RECORDS, JSON_RECORDS[-1:], {}, None, "[]")
]
BOOKING_EDGE_CASES = {
    "data_date": [
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 12, 30),
        date(2025, 6, 1),
    ],
    "account_id": [-1, 2**63 - 1, 2**63 - 2],
    "region": EDGE_CASE_STRINGS,
    "quantity": [-3, 0, 50, 51, 10**12],
    "revenue": EDGE_CASE_NUMBERS,
    "cost": EDGE_CASE_NUMBERS,
    "ship_date": RAW_DATE_STRINGS,
    "tax_amount": ["+1", "1.", ".5", "1e2", "١", *EDGE_CASE_STRINGS],
    "note": EDGE_CASE_STRINGS,
    "updated_at": BOUNDARY_TIMESTAMPS,
}
EDGE_CASE_VALUES = {
    "metric_samples": {
        "value": [*EDGE_CASE_NUMBERS, math.inf, -math.inf, 1.0, 30.0, 600.0, 900.0],
        "received_at": BOUNDARY_TIMESTAMPS,
    },
    "etl_source": BOOKING_EDGE_CASES,
    "source_changes": BOOKING_EDGE_CASES
    | {"op": ["Insert", "delete", ""], "id": [-5, 10000000001]},
    "sync_source": {
        "date_column": BOUNDARY_TIMESTAMPS,
        "numeric_col": EDGE_CASE_NUMBERS,
        "date_col": RAW_DATE_STRINGS,
        "status": EDGE_CASE_STRINGS,
    },
    "dags": {
        "tasks": [
            [],
            [None],
            [
                dict(
                    task_id=name,
                    operator=None,
                    upstream=[None, *EDGE_CASE_STRINGS[-3:]],
                )
                for name in [None, *EDGE_CASE_STRINGS]
            ],
        ],
        "issues": [
            [None],
            [
                dict(severity="errors", component=c, message=m)
                for c, m in zip([".a", "", None] * 4, EDGE_CASE_STRINGS)
            ],
        ],
    },
    "dag_runs": {
        "run_id": ["", "shared"],
        "execution_date": BOUNDARY_TIMESTAMPS,
        "end_date": BOUNDARY_TIMESTAMPS,
        "conf": [
            *JSON_DOCUMENTS,
            *[
                json.dumps({"start": "2024-3-1", "end": day})
                for day in (1, None, "", "2024-2-27", "2024-03-01 ")
            ],
            json.dumps({"bucket": "gs://gs://é", "path": "//a b"}),
        ],
    },
    "task_instances": {
        "run_id": ["", "shared"],
        "state": ["failed", "upstream_failed", "Success"],
        "start_date": BOUNDARY_TIMESTAMPS,
        "end_date": BOUNDARY_TIMESTAMPS,
        "duration": [math.nan, math.inf, 0.0, -1.5],
    },
    "task_events": {
        "event_type": ["failure"],
        "environment": EDGE_CASE_STRINGS,
        "event_time": BOUNDARY_TIMESTAMPS,
        "error_text": ["🚚" * 2001],
    },
    "variable_defs": {
        "var_key": [*EDGE_CASE_STRINGS, "environment", "🚚" * 250],
        "section": ["", "dev_only"],
        "revision": [3],
    },
    "connection_defs": {
        "conn_id": [*EDGE_CASE_STRINGS, "{ENV}", "prod"],
        "conn_type": ["bigquery", "aws", "Postgres", ""],
        "extra": [*JSON_DOCUMENTS, '{"project":null}', ' {"project":{"a":[1]}}'],
        "environments": [[], [None], [None, "prod"]],
        "prod_config": [dict(host="", login=None, port=None)],
    },
    "http_calls": {
        "body": JSON_DOCUMENTS,
        "status_code": [200, 399, 400, 503],
        "request_id": [1],
        "called_at": BOUNDARY_TIMESTAMPS,
    },
}

EDGE_CASE_OBJECTS = {
    "no_folder.csv": "\n",
    "/rooted//twice/": None,
    "raw/2024/02/29/deep/_hidden": 'note,id,extra\n"",-4,x,surplus\n"a\r\nb",+5\n\r\n\n,\n',
    "raw/2024/02/30/a.csv": "id\n1",
    "raw/2023/07/01/only_empty.csv": "",
    "raw/loose.csv": "id,quantity\n2,9223372036854775808",
    "source/data/2024/02/29/a.CSV": "Value A,ID\n1e3,x\n",
    "source/data/loose": "h\n1,,NaN,,,,,\n",
    "backups/a_20240301_000000_manifest.json": "[]",
    "backups/x/_20240230_000000_manifest.json": '{"timestamp": "2020-01-01T00:00:00", "files": [null, {}]}',
    "backups/x/_20240301_235959_manifest.json": '{"backup_id": 0, "timestamp": 0, "backup_type": "", "files": [null]}',
    "backups/x/a/_20240303_000000_manifest.json": '{"backup_id": 0, "timestamp": 0, "backup_type": "", "files": {}}',
}


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> str:
    """Copy and shuffle the tables in ``source_dir``, injecting edge cases, nulls and duplicates while keeping keys valid."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        if table_name in DUPLICATE_KEY_COLUMNS:
            rows = list(
                {row[DUPLICATE_KEY_COLUMNS[table_name]]: row for row in rows}.values()
            )
        for row in rows:
            for column in row:
                if (
                    column in EDGE_CASE_VALUES.get(table_name, {})
                    and rng.random() < 0.2
                ):
                    row[column] = rng.choice(EDGE_CASE_VALUES[table_name][column])
                elif (
                    column not in NON_NULLABLE_COLUMNS[table_name].split()
                    and rng.random() < 0.04
                ):
                    row[column] = None
        if table_name == "bucket_objects":
            rows += [
                dict(
                    object_name=n,
                    size_bytes=1,
                    created_at=BOUNDARY_TIMESTAMPS[0],
                    content=c,
                )
                for n, c in EDGE_CASE_OBJECTS.items()
            ]
        if table_name == "etl_source":
            rows += [
                rows[0] | {"id": boundary_id}
                for boundary_id in (-(2**63), -1, 2**63 - 1)
            ]
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
