"""Wall-clock timestamp helpers and parsers for the formats from POS systems, sheets and forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    convert_timezone,
    explode,
    expr,
    floor,
    lit,
    month,
    quarter,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    substring_index,
    trim,
    trunc,
    when,
)

from brewtally.functions import ColumnOrName, as_column
from brewtally.policy import FISCAL_FIRST_MONTH, LOCAL_ZONE

HOUR = 3600
DAY = 24 * HOUR

_YEAR_PATTERN = r"(?:19|20|21)\d\d"
_YEAR_FIRST_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}(?:-\d\d?+-|/\d\d?+/)\d\d?+(?: \d\d?+:\d\d?+(?::\d\d?+)?+)?+\z"
)
# Matches any string: captures the fields of a timestamp, or consumes the input with no captures.
_ANY_TIME_PATTERN = rf"""(?sx) \A (?:
    \ * (?: ({_YEAR_PATTERN}) ([-/]) (\d\d?) \2 (\d\d?) | (\d\d?) / (\d\d?) / ({_YEAR_PATTERN}) )
    (?: ([\ T] \d\d? : \d\d?) (?: (: \d\d?) (?: \. \d+)? )? )? \ * \z
    | .* )"""
_ISO_REPLACEMENT = "$1$7-$3$5-$4$6$8$9"
_YEAR_MONTH_PATTERN = rf"\A *{_YEAR_PATTERN}[-/]\d\d? *\z"
_TIME_OF_DAY_PATTERN = r"\A *(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)? *\z"
_UTC_TIMESTAMP_PATTERN = (
    rf"\A *({_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)Z *\z"
)
_MONTH_DAY_TIME_PATTERN = r"\d\d?-\d\d? \d\d?:\d\d?"


def _normalize_date_separators(text: Column) -> Column:
    return replace(text, lit("/"), lit("-"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse `Y-M-D`, `Y/M/D` or `M/D/Y` with an optional time, to the second; null if invalid.

    Most values are year-first and take a fast path that skips reordering, halving the parse cost.
    """
    text = as_column(text)
    iso = when(
        text.rlike(_YEAR_FIRST_TIME_PATTERN), _normalize_date_separators(text)
    ).otherwise(regexp_replace(text, _ANY_TIME_PATTERN, _ISO_REPLACEMENT))
    return iso.try_cast("timestamp_ntz")


def parse_day(text: ColumnOrName) -> Column:
    return as_date(parse_time(text))


def parse_month(text: ColumnOrName) -> Column:
    """Parse `Y/M`, `Y-M` or a timestamp to the first day of its month; null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_YEAR_MONTH_PATTERN),
        _normalize_date_separators(text).try_cast("date"),
    ).otherwise(month_of(parse_time(text)))


def parse_clock(text: ColumnOrName) -> Column:
    """Return a trimmed `H:M` or `H:M:S` string without fractional seconds; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIME_OF_DAY_PATTERN), substring_index(trim(text), ".", 1))


def first_clock_in(text: ColumnOrName) -> Column:
    """Extract the first `HH:MM:SS` match, such as the start of a range; null if there is none."""
    return regexp_substr(text, lit(r"\d\d:\d\d:\d\d"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp ending in `Z` as naive UTC, keeping subseconds; null if invalid."""
    return regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def lacks_year(text: ColumnOrName) -> Column:
    return as_column(text).rlike(rf"\A *{_MONTH_DAY_TIME_PATTERN} *\z")


def parse_time_in_year(text: ColumnOrName, year: Column) -> Column:
    """Parse `Y-M-D H:M`, or `M-D H:M` in the given year; null for any other format."""
    trimmed = trim(text)
    with_year = when(lacks_year(text), concat_ws("-", year, trimmed)).otherwise(trimmed)
    return regexp_extract(
        with_year, rf"\A{_YEAR_PATTERN}-{_MONTH_DAY_TIME_PATTERN}\z", 0
    ).try_cast("timestamp_ntz")


def combine_date_and_time(day: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and a time string into a timestamp; null if either is null or invalid."""
    return concat(as_column(day).cast("string"), lit(" "), time_of_day).try_cast(
        "timestamp_ntz"
    )


def truncate_to_seconds(time: ColumnOrName) -> Column:
    """Drop fractional seconds. `date_trunc` would convert the value to the session time zone."""
    return substring_index(as_column(time).cast("string"), ".", 1).cast("timestamp_ntz")


def local_time(utc_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to the stores' local time, truncated to seconds."""
    return truncate_to_seconds(convert_timezone(lit("UTC"), lit(zone), utc_time))


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    return trunc(as_date(time), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return ((F.year(end) - F.year(start)) * 12 + month(end) - month(start)).cast("long")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(time: ColumnOrName, bucket_seconds: int = HOUR) -> Column:
    """Return a timestamp's fixed-width bucket index, monotonically non-decreasing in time."""
    return floor(
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), time) / bucket_seconds
    )


def _shift_to_fiscal_calendar(time: ColumnOrName) -> Column:
    return add_months(as_date(time), 1 - FISCAL_FIRST_MONTH)


def fiscal_year(time: ColumnOrName) -> Column:
    return F.year(_shift_to_fiscal_calendar(time)).cast("long")


def fiscal_quarter(time: ColumnOrName) -> Column:
    return quarter(_shift_to_fiscal_calendar(time)).cast("long")


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Generate one row per calendar day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(start_date, end_date))
