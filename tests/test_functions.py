"""Test column functions against manually calculated values. Invalid inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from brewtally.functions import numbers, text, times
from brewtally.functions.flags import booking_flags
from brewtally.policy import KPI_STORES, PUBLISHED_STORES, Period, fiscal_year_start
from tests.building import at, make_dataframe, settings
from tests.comparing import assert_rows
from tests.messy_feeds import BAD_TIMES

INVALID_NUMBERS = [
    "",
    "なし",
    "1e3",
    "+1",
    "1.",
    ".5",
    "1,000",
    "NaN",
    "1234567890123",
    "\u30001",
    "1\n",
]

CASES = {
    "number": (
        numbers.parse_number,
        {
            " 3 ": 3.0,
            "１.５": 1.5,
            "-2.25": -2.25,
            "007": 7.0,
            **dict.fromkeys(INVALID_NUMBERS),
        },
    ),
    "whole": (
        numbers.parse_whole,
        {
            "2.9": 2,
            "-2.9": -2,
            "-0.5": 0,
            "0.99999999999999999999": 0,
            "999999999999.9": 999999999999,
        },
    ),
    "first number": (
        numbers.first_number_in,
        {"【１０２】2階": 102, "なし": None, "1234567890123": None},
    ),
    "time": (
        times.parse_time,
        {
            "2025/4/1 9:5": at("2025-04-01 09:05"),
            " 2025-04-01T09:05:07.999 ": at("2025-04-01 09:05:07"),
            "4/1/2025": at("2025-04-01"),
            "2024-2-29 23:59:59": at("2024-02-29 23:59:59"),
            "2025-03-09 02:30": at("2025-03-09 02:30"),
            "1900-1-1": at("1900-01-01"),
            **dict.fromkeys(BAD_TIMES),
        },
    ),
    "month": (
        times.parse_month,
        {
            " 2025/4 ": date(2025, 4, 1),
            "4/30/2025 9:00": date(2025, 4, 1),
            "2025/13": None,
            "2025": None,
        },
    ),
    "clock": (
        times.parse_clock,
        {" 9:5 ": "9:5", "23:59:59.9": "23:59:59", "24:00": None, "9": None},
    ),
    "first clock": (
        times.first_clock_in,
        {"第2部 10:30:00～11:30:00": "10:30:00", "9:00-10:00": None},
    ),
    "local time": (
        lambda column: times.local_time(times.parse_instant(column)),
        {
            "2025-12-31T15:30:00.999999Z": at("2026-01-01 00:30"),
            "1950-07-01T00:00:00.5Z": at("1950-07-01 09:00"),
            "2025-12-31T15:30:00": None,
            "2025-12-31T15:30:00.1234567Z": None,
        },
    ),
    "time in year": (
        lambda column: times.parse_time_in_year(column, lit(2025)),
        {
            " 1-2 3:04 ": at("2025-01-02 03:04"),
            "2024-02-29 10:00": at("2024-02-29 10:00"),
            **dict.fromkeys(
                ["02-29 10:00", "01-02 03:04:05", "2025/1/2 3:04", "2025-01-02"]
            ),
        },
    ),
    "fiscal year": (times.fiscal_year, {"2025-03-31": 2024, "2025-04-01": 2025}),
    "fiscal quarter": (
        times.fiscal_quarter,
        {"2025-03-31": 4, "2025-05-31": 1, "2025-07-01": 2},
    ),
    "strip": (text.strip_white_space, {"\u3000\t北 店\xa0\n": "北 店", " ": ""}),
    "no spaces": (text.without_spaces, {" 北\u3000 一\t": "北一\t"}),
    "toggle": (
        lambda column: text.with_suffix_toggled(column, "店"),
        {"北": "北店", "北店店": "北店", "": "店"},
    ),
    "id": (
        text.id_text,
        {"12.0": "12", "12.0.0": "12.0", "12.00": "12.00", "12.0\n": "12.0\n"},
    ),
    "recode": (
        lambda column: text.recode(column, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "ab": "ab"},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case, ansi):
    function, expected = CASES[case]
    expected = {**expected, None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_dataframe(
            spark, "cell string", [(value,) for value in expected]
        )
        assert_rows(
            input_df.withColumn("value", function("cell")), "", list(expected.items())
        )


def test_cancellation_note_overrides_only_planned_status(spark):
    expected = [
        ("参加", "キャンセル", 1, 0, 0, 0),
        ("キャンセル", None, 0, 0, 1, 0),
        ("無断欠席", "キャンセル", 0, 0, 0, 1),
        ("参加予定", "キャンセル", 0, 0, 1, 0),
        ("参加予定", "無断欠席", 0, 0, 0, 1),
        ("参加予定", "参加", 0, 1, 0, 0),
        ("参加予定", None, 0, 1, 0, 0),
        (None, "キャンセル", 0, 0, 0, 0),
    ]
    bookings_df = make_dataframe(spark, "status string, note string", expected)
    assert_rows(bookings_df.withColumns(booking_flags("status", "note")), "", expected)


def test_store_scopes_filter_by_store_code(spark):
    stores_df = make_dataframe(
        spark, "store_code long", [(code,) for code in (None, 0, 1, 117, 120, 499, 500)]
    )
    assert_rows(stores_df.filter(KPI_STORES.covers()), "", [(1,), (499,)])
    assert_rows(
        stores_df.filter(PUBLISHED_STORES.covers()),
        "",
        [(0,), (1,), (117,), (120,), (499,)],
    )


def test_period_ends_on_first_day_of_following_month():
    assert Period.of_months("202511", "202512") == Period(
        date(2025, 11, 1), date(2026, 1, 1)
    )
    assert Period.of_months("202502", "202502") == Period(
        date(2025, 2, 1), date(2025, 3, 1)
    )


@pytest.mark.parametrize(
    "last",
    ["202513", "202500", "2025-09", "20259", "２０２５０９", "202509\n", "202412"],
)
def test_period_rejects_malformed_or_reversed_months(last):
    with pytest.raises(ValueError):
        Period.of_months("202501", last)


def test_fiscal_year_starts_on_or_before_given_date():
    assert fiscal_year_start(date(2026, 3, 31)) == date(2025, 4, 1)
    assert fiscal_year_start(date(2026, 4, 1)) == date(2026, 4, 1)
