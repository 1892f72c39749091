"""Tests for rounding, text formatting, date arithmetic and time zone functions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pulsemart.functions import dates, numbers, text, zones


@pytest.fixture
def check(spark):
    def assert_outputs(func, input_type: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", func(F.col("value"))).collect()) == expected
        )

    return assert_outputs


def test_rounds_half_away_from_zero_despite_float_error(check):
    expected = {
        0.145: 0.15,
        1.005: 1.01,
        -2.675: -2.68,
        0.1449999: 0.14,
        1e300: 1e300,
        None: None,
    }
    check(lambda value: numbers.round_half_away(value, 2), "double", expected)


def test_rounding_avoids_negative_zero(check):
    check(
        lambda value: numbers.round_half_away(value, 2).cast("string"),
        "double",
        {-0.001: "0.0"},
    )


def test_percent_change_divides_by_signed_base(check):
    expected = {2.0: 50.0, -2.0: -250.0, 0.0: None, 0.1 + 0.2 - 0.3: None, None: None}
    check(lambda base: numbers.percent_change(F.lit(3.0), base), "double", expected)


def test_formats_numbers_without_trailing_zeros_or_exponent(check):
    check(
        text.plain_number,
        "double",
        {100.0: "100", 5.2: "5.2", -0.05: "-0.05", 0.0: "0", 1e8: "100000000"},
    )


def test_durations_do_not_roll_over_into_days(check):
    check(
        text.duration_text, "bigint", {0: "0:00:00", 3599: "0:59:59", 90000: "25:00:00"}
    )


def test_html_is_escaped_once(check):
    check(
        text.escape_html,
        "string",
        {"<a href='x'>&amp;\"": "&lt;a href=&#39;x&#39;&gt;&amp;amp;&quot;"},
    )


def test_weeks_start_on_monday_at_midnight(check):
    sunday = datetime(2025, 1, 5, 23, 59, 59, 999999)
    monday = datetime(2025, 1, 6)
    check(
        dates.week_start,
        "timestamp_ntz",
        {sunday: date(2024, 12, 30), monday: date(2025, 1, 6)},
    )


def test_dates_and_times_are_parsed_strictly(check):
    check(
        dates.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-6-1": None},
    )
    check(
        dates.parse_time,
        "string",
        {
            "2025-06-01T08:00:00.5": datetime(2025, 6, 1, 8, 0, 0, 500000),
            "2025-06-01": None,
            "now": None,
            "": None,
        },
    )


def test_accepts_only_exact_iana_zone_names(check):
    rejected = dict.fromkeys(
        ["europe/london", "PST", "+02:00", "Nowhere/Land", "", None]
    )
    check(
        lambda _: zones.iana_zone("value"),
        "string",
        {"Asia/Tokyo": "Asia/Tokyo", "EST": "Etc/GMT+5", **rejected},
    )


def test_dst_gap_and_overlap_use_pre_transition_offset(check):
    gap_time = datetime(2025, 3, 30, 1, 30)
    overlap_time = datetime(2024, 10, 27, 1, 30)
    expected = {
        gap_time: datetime(2025, 3, 30, 1, 30),
        overlap_time: datetime(2024, 10, 27, 0, 30),
    }
    check(
        lambda local_time: zones.to_utc(local_time, F.lit("Europe/London")),
        "timestamp_ntz",
        expected,
    )
