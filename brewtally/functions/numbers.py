"""Parsers for manually entered numbers from sheets and forms, and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    substring_index,
    translate,
    try_divide,
    when,
)

from brewtally.functions import ColumnOrName, as_column

DIGIT = "[0-9０-９]"
_NUMBER_PATTERN = rf"\A *-?{DIGIT}{{1,12}}(?:\.{DIGIT}+)? *\z"


def _normalize_number_text(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(
        text.rlike(_NUMBER_PATTERN),
        translate(text, "０１２３４５６７８９", "0123456789"),
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal in ASCII or full-width digits as a double; null if invalid."""
    return _normalize_number_text(text).cast("double")


def parse_whole(text: ColumnOrName) -> Column:
    """Parse as a long. Truncate the text before casting, so `0.99…9` never rounds to 1."""
    return substring_index(_normalize_number_text(text), ".", 1).cast("long")


def first_number_in(text: ColumnOrName) -> Column:
    """Extract the first digit sequence as a long, or null if there is none."""
    return parse_whole(regexp_extract(text, f"{DIGIT}+", 0))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is null or zero."""
    return try_divide(numerator, denominator)


def attainment(actual: ColumnOrName, goal: ColumnOrName) -> Column:
    """Return `actual / goal`, or null if the goal is not positive."""
    return when(as_column(goal) > 0, safe_divide(actual, goal))
