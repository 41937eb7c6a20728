"""Tests for column functions and date helpers. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rooftree.functions.conversions import to_count, to_identifier, to_number
from rooftree.functions.dates import business_date, date_range
from rooftree.functions.json_values import json_kind, json_number, json_string
from rooftree.plans.conform import with_date_and_time
from tests.odd_tables import DAY, INF, NAN


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def assert_converts(spark, convert, input_type, cases):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    assert [
        result for (result,) in input_df.select(convert(F.col("value"))).collect()
    ] == list(cases.values())


def test_to_identifier_accepts_only_ascii_integers_within_64_bits(spark, either_mode):
    valid_cases = {" 7 ": 7, "007": 7, "+8": 8, "-9223372036854775808": -(2**63)}
    invalid_cases = dict.fromkeys(
        [
            "9223372036854775808",
            "1.0",
            "1e3",
            "1\n",
            "\t2",
            "1 2",
            "٣",
            "M1",
            "-",
            "",
            None,
        ]
    )
    assert_converts(spark, to_identifier, "string", valid_cases | invalid_cases)


def test_to_count_truncates_toward_zero_within_32_bits(spark, either_mode):
    valid_cases = {2.9: 2, -2.9: -2, 2147483647.9: 2**31 - 1, -2147483648.9: -(2**31)}
    assert_converts(
        spark,
        to_count,
        "double",
        valid_cases | dict.fromkeys([2.0**31, NAN, INF, -INF, None]),
    )


def test_to_number_converts_only_numeric_strings(spark, either_mode):
    valid_cases = {"3": 3.0, " 4.5 ": 4.5, "-.5": -0.5, "1e3": 1000.0}
    assert_converts(
        spark,
        to_number,
        "string",
        valid_cases | dict.fromkeys(["2F", "0x1p3", "1,200", "true", "", None]),
    )


def test_date_is_parsed_even_when_time_is_invalid(spark, unusual_session):
    expected = {
        "2024-03-10T02:30:00Z": (DAY, "02:30:00"),
        "2024-03-10 23:59:59.999": (DAY, "23:59:59"),
        "2024-03-10Z": (DAY, "00:00:00"),
        "2024-03-10T": (DAY, None),
        "2024-03-10T24:00:00Z": (DAY, None),
        "2024-03-10T01:02:03+01:00": (DAY, None),
        "2024-02-30T01:00:00Z": (None, None),
        "2024-3-1": (None, None),
        "since 2024-03-10": (None, None),
    }
    parsed_df = with_date_and_time(
        spark.createDataFrame([(text,) for text in expected], "list_date string")
    )
    assert parsed_df.select("date", "list_time").collect() == list(expected.values())


def test_json_accessors_preserve_value_types(spark):
    def apply_json_accessors(json_column):
        value = F.parse_json(json_column)
        return F.struct(json_kind(value), json_string(value), json_number(value))

    expected = {
        '"5"': ("string", "5", None),
        "5": ("number", None, 5.0),
        "2.5e1": ("number", None, 25.0),
        "true": ("boolean", None, None),
        "null": ("null", None, None),
        "[5]": ("array", None, None),
        "{}": ("object", None, None),
        None: (None, None, None),
    }
    assert_converts(spark, apply_json_accessors, "string", expected)


@pytest.mark.parametrize(
    "moment",
    [
        "2024-03-11T00:00:00+00:00",
        "2024-03-10T19:30:00-05:00",
        "2024-03-12T08:59:59+09:00",
    ],
)
def test_business_date_is_day_before_utc_date(moment):
    assert business_date(datetime.fromisoformat(moment)) == DAY


def test_business_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="UTC offset"):
        business_date(datetime(2024, 3, 11))


def test_date_range_is_inclusive_and_rejects_end_before_start():
    assert [day.day for day in date_range(date(2024, 2, 28), date(2024, 3, 1))] == [
        28,
        29,
        1,
    ]
    with pytest.raises(ValueError, match="before it starts"):
        date_range(DAY, date(2024, 3, 9))
