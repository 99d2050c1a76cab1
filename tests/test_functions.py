from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampType

from tidemill.functions import bands, clock, dates, documents, paths, values
from tidemill.operators.frames import create_summary_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = create_summary_df(
            spark, [(case,) for case in cases], f"given {input_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    input_df.select(column_fn(F.col("given"))).toArrow()[0].to_pylist(),
                )
            )
            == cases
        )

    return assert_cases


INVALID_DATES = [
    "2024-02-30",
    "02/15/2024",
    " 2024-02-15",
    "2024-02-15\n",
    "0000-01-01",
    "+12024-01-01",
    "24-1-1",
    "",
    None,
]
INVALID_DATE_PASSTHROUGH = {text: text for text in INVALID_DATES}


def test_reformat_date(check):
    check(
        lambda text: dates.reformat_date(text, "yyyy-M-d", "MM/dd/yyyy"),
        {"2023-1-15": "01/15/2023"} | INVALID_DATE_PASSTHROUGH,
    )
    check(
        lambda text: dates.reformat_date(text, "MM/dd/yyyy", "MMM dd, yyyy"),
        {"01/15/2023": "Jan 15, 2023", "x": "x"},
    )


def test_add_and_subtract_days(check):
    cases = {
        "2023-01-15": "2023-01-20",
        "2023-12-31": "2024-01-05",
        "2024-2-24": "2024-02-29",
        "0001-1-1": "0001-01-06",
    }
    check(lambda text: dates.add_days(text, 5), cases | INVALID_DATE_PASSTHROUGH)
    check(
        lambda text: dates.subtract_days(text, 1),
        {"2023-02-01": "2023-01-31", "2023-01-01": "2022-12-31"},
    )
    check(lambda text: dates.subtract_days(text, -5), {"2023-01-15": "2023-01-20"})
    datetime_format = "yyyy-MM-dd HH:mm"
    check(
        lambda text: dates.add_days(text, 1, datetime_format, datetime_format),
        {"2023-01-31 13:45": "2023-02-01 13:45"},
    )


def test_month_bounds(check):
    check(
        dates.month_start,
        {"2023-02-28": "2023-02-01", "2023-12-31": "2023-12-01"}
        | INVALID_DATE_PASSTHROUGH,
    )
    check(
        dates.month_end,
        {
            "2023-02-01": "2023-02-28",
            "2024-2-15": "2024-02-29",
            "2023-04-10": "2023-04-30",
        },
    )


def test_date_range(check):
    cases = {
        "2023-01-03": ["2023-01-01", "2023-01-02", "2023-01-03"],
        "2023-1-1": ["2023-01-01"],
        "2022-12-31": ["2022-12-31", "2023-01-01"],
        "soon": ["soon", "2023-01-01"],
    }
    check(lambda start: dates.date_range(start, F.lit("2023-01-01")), cases)


@pytest.mark.parametrize("start_month", [1, 2, 7, 12])
def test_fiscal_quarter_matches_python_reference(check, start_month):
    def month_index_to_date(month_index: int) -> date:
        return date(month_index // 12, month_index % 12 + 1, 1)

    def compute_expected_quarter(day: date) -> dict:
        year, month_offset = divmod(day.year * 12 + day.month - start_month, 12)
        start_index = year * 12 + start_month - 1 + month_offset // 3 * 3
        bounds = dict(
            quarter_start=month_index_to_date(start_index),
            quarter_end=month_index_to_date(start_index + 3) - timedelta(days=1),
        )
        return dict(fiscal_year=year, fiscal_quarter=month_offset // 3 + 1, **bounds)

    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
    check(
        lambda day: dates.fiscal_quarter(day, start_month),
        {day: compute_expected_quarter(day) for day in days},
        "date",
    )


def test_parse_user_entered_dates_and_amounts(check):
    leap_day = date(2024, 2, 29)
    check(
        dates.parse_typed_day,
        {
            " 2024-2-29 ": leap_day,
            "2/29/2024": leap_day,
            "2/29/2023": None,
            "\t2024-2-29": None,
        },
    )
    amount_cases = {
        " 3.10 ": 3.1,
        "-2": -2.0,
        "+.5": 0.5,
        "$3": None,
        "3,10": None,
        "1e3": None,
        "NaN": None,
        "3d": None,
    }
    check(values.parse_amount, amount_cases)


def test_parse_as_casts_strictly(check):
    integer_cases = {
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
        " 1": None,
        "1\n": None,
    }
    check(lambda text: values.parse_as(text, LongType()), integer_cases)
    check(
        lambda text: values.parse_as(text, DoubleType()),
        {"1e-05": 1e-5, "7": 7.0, "Infinity": None, "0x1p3": None},
    )
    check(
        lambda text: values.parse_as(text, DateType()),
        {"2024-02-29": date(2024, 2, 29), "2024": None},
    )
    timestamp_cases = {
        "2024-02-29 01:02:03": datetime(2024, 2, 29, 1, 2, 3, tzinfo=timezone.utc),
        "2024-02-29 24:00:00": None,
    }
    check(lambda text: values.parse_as(text, TimestampType()), timestamp_cases)


def test_is_finite(check):
    check(
        values.is_finite,
        {-1e308: True, float("inf"): False, float("-inf"): False, float("nan"): False},
        "double",
    )


def test_window_and_tick_indexes_are_exact_at_boundaries_and_before_epoch(check):
    boundary_micros = [-15_000_001, -1, 0, 1, 14_999_999, 15_000_000, 15_000_001]
    check(
        lambda micros: clock.window_index(F.timestamp_micros(micros), 15),
        dict(zip(boundary_micros, [-2, -1, 0, 0, 0, 1, 1])),
        "long",
    )
    check(
        lambda micros: clock.ceil_tick_index(F.timestamp_micros(micros), 15),
        dict(zip(boundary_micros, [-1, 0, 0, 1, 1, 1, 2])),
        "long",
    )


def test_parse_json_rejects_malformed_documents(check):
    # The malformed documents are synthetic test data.
    malformed_docs = [
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, 2',
        '{"a": 1}, 2]',
        '{"a": 1',
        "{'a': 1}",
        "NaN",
        " ",
        "",
        None,
    ]
    valid_docs = [
        '\n {"a": [1, null]} ',
        '{"a": 1, "a": 2}',
        "[]",
        "null",
        '"text"',
        "7",
    ]
    check(
        lambda text: documents.parse_json(text).isNotNull(),
        dict.fromkeys(malformed_docs, False) | dict.fromkeys(valid_docs, True),
    )
    check(
        lambda text: documents.parse_json_object(text).isNotNull(),
        {" {}": True, "[{}]": False, "null": False},
    )


def test_json_accessors_respect_value_types(check):
    def apply_accessors(text):
        accessors = [
            documents.string_at,
            documents.integer_at,
            documents.number_at,
            documents.has_path,
            documents.has_value,
        ]
        return F.array(
            *[
                accessor(documents.parse_json(text), "$.a").cast("string")
                for accessor in accessors
            ]
        )

    cases = {
        '{"a": "1\\u00e9"}': ["1é", None, None, "true", "true"],
        '{"a": 1}': [None, "1", "1.0", "true", "true"],
        '{"a": 1.5}': [None, None, "1.5", "true", "true"],
        '{"a": true}': [None, None, None, "true", "true"],
        '{"a": {"b": "c"}}': [None, None, None, "true", "true"],
        '{"a": null}': [None, None, None, "true", "false"],
        '{"A": 1}': [None, None, None, "false", "false"],
    }
    check(apply_accessors, cases)


def test_prepend_key_preserves_original_formatting(spark):
    text = ' { "z": 1.50, "p": {"q": ["é", null]} }'
    value = documents.get_variant(documents.parse_json(F.lit(text)), "$.p")
    updated_json = (
        spark.range(1)
        .select(documents.prepend_key(F.lit(text), "new", value))
        .first()[0]
    )
    assert json.loads(updated_json) == json.loads(text) | {"new": {"q": ["é", None]}}
    assert updated_json.endswith(text[2:])


def test_paths(check):
    for bucket_name in ("test-bucket", "gs://test-bucket"):
        cases = {
            "file.txt": "gs://test-bucket/file.txt",
            "/file.txt": "gs://test-bucket/file.txt",
        }
        check(
            lambda path, bucket_name=bucket_name: paths.object_uri(
                F.lit(bucket_name), path
            ),
            cases | {"//a": "gs://test-bucket//a"},
        )
    check(
        paths.folders_above,
        {"a/b/c.csv": ["a/", "a/b/"], "c.csv": [], "/a//": ["/", "/a/", "/a//"]},
    )
    check(paths.folder_of, {"a/é/c.csv": "a/é/", "c.csv": "", "a/": "a/"})
    date_cases = {
        "raw/2024/02/29/x/y.csv": date(2024, 2, 29),
        "raw/2024/02/30/y.csv": None,
        "old/raw/2024/02/29/y": None,
    }
    check(lambda path: paths.parse_path_date(path, "raw/"), date_cases)
    assert (
        paths.dated_prefix("reports/monthly", date(2023, 1, 1))
        == "reports/monthly/2023/01/01/"
    )


def test_label_by_threshold_tolerates_floating_point_error(check):
    cases = {
        94.9: None,
        95.0: "yellow",
        98.99999999999: "green",
        101.0: "green",
        None: None,
    }
    check(
        lambda value: bands.label_by_threshold(value, {99: "green", 95: "yellow"}),
        cases,
        "double",
    )
