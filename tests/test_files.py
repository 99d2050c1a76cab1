"""Tests for reading delimited files and directories and writing exports."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.support import time_at, bucket, collect_sorted_rows, table
from tidemill.jobs import loading
from tidemill.operators.frames import create_summary_df
from tidemill.plans.loads import file_load
from tidemill.sources import files

SPECIAL_CHAR_TEXTS = [
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "\r",
    "  padded ",
    "back\\slash\\",
    '\\"',
    "#",
    "雾🚚",
    "007",
]


def test_header_names_are_case_sensitive(spark, tmp_path):
    objects_df = bucket(
        spark, {"raw/a": "id,region\n1,north", "raw/b": "id,Region\n2,7\n3,8"}
    )
    objects_df.write.parquet(str(tmp_path / "bucket_objects.parquet"))
    assert collect_sorted_rows(file_load(spark, str(tmp_path))) == [
        ("Region", "bigint", 1, 3, 1, 2),
        ("id", "bigint", 2, 3, 0, 3),
        ("region", "string", 1, 3, 2, 1),
    ]


def test_schema_is_inferred_from_all_files(spark):
    first_csv = "whole,number,day,moment,text,a.b,void\n1,1,2024-02-29,2024-02-29 01:02:03,1,2024-02-30,NA\n"
    result = files.read_csv_with_headers(
        bucket(
            spark,
            {"a": first_csv, "b": "text,number,whole\n 2,2.5,N/A\n", "c": "void\n"},
        )
    )
    expected_types = dict(
        whole="bigint",
        number="double",
        day="date",
        moment="timestamp",
        text="string",
        void="string",
    )
    assert dict(result.rows.dtypes) == expected_types | {"a.b": "string"}
    assert (result.file_counts["void"], result.file_counts["day"]) == (2, 1)
    assert collect_sorted_rows(result.rows, "number", "text") == [
        (2.5, " 2"),
        (1.0, "1"),
    ]


@pytest.mark.parametrize("file_format", ["json", "parquet", "orc"])
def test_load_files_merges_schemas(spark, store, tmp_path, file_format):
    create_summary_df(spark, [(1, "a")], "x long, y string").write.save(
        str(tmp_path / "a"), file_format
    )
    create_summary_df(spark, [(2,)], "x long").write.save(
        str(tmp_path / "b"), file_format
    )
    assert collect_sorted_rows(
        loading.load_files([str(tmp_path)], store.table("t"), file_format), "x", "y"
    ) == [
        (1, "a"),
        (2, None),
    ]


def test_invalid_record_rejects_only_its_file(spark, store):
    target = store.table("target")
    target.replace(
        create_summary_df(
            spark, [(0, 0.0, "old")], "id long, amount double, note string"
        )
    )
    contents = {
        "good": "1;NaN;NA\n\n2;;",
        "short": "3;1;a\n4;1",
        "typo": "5;x;a",
        "keyless": ";1;a",
        "none": None,
    }
    status_df = loading.append_delimited(
        bucket(spark, contents), target, ";", header=False, required=["id"]
    )
    assert collect_sorted_rows(status_df) == [
        ("good", 2, 0, "loaded", 2),
        ("keyless", 1, 1, "refused", 0),
        ("none", 0, 0, "loaded", 0),
        ("short", 2, 1, "refused", 0),
        ("typo", 1, 1, "refused", 0),
    ]
    assert collect_sorted_rows(
        target.read().selectExpr("id", "isnan(amount)", "note")
    ) == [
        (0, False, "old"),
        (1, True, "NA"),
        (2, False, None),
    ]


def test_record_file_counts_appends_only_successful_files(spark, store):
    objects_df = bucket(spark, {"a": 'h\r\n"é\n"\n\nx', "b": "h\n", "c": "", "d": None})
    for _ in range(2):
        status_df = loading.record_file_counts(
            objects_df, store.table("results"), time_at()
        )
    expected_errors = [("c", 0, 0, 0, "error"), ("d", 0, 0, 0, "error")]
    assert collect_sorted_rows(status_df) == [
        ("a", 5, 4, 11, "success"),
        ("b", 1, 0, 2, "success"),
        *expected_errors,
    ]
    assert (
        collect_sorted_rows(store.table("results").read(), "file_name", "processed_at")
        == [("a", time_at())] * 2 + [("b", time_at())] * 2
    )
