"""Helpers for normalizing manually entered text and building composite keys from it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from brewtally.functions import ColumnOrName, as_column

# Placeholders for null timestamps and other null components in published keys.
MISSING_TIME = "NaT"
MISSING_VALUE = "nan"


def replace_sequentially(
    text: ColumnOrName, replacements: Iterable[tuple[str, str]]
) -> Column:
    """Apply literal replacements in order, each to the result of the previous one."""
    text = as_column(text)
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def without_spaces(text: ColumnOrName) -> Column:
    """Remove every ASCII and ideographic space."""
    return translate(text, " \u3000", "")


def strip_white_space(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def with_suffix_toggled(text: ColumnOrName, suffix: str) -> Column:
    """Remove a trailing `suffix` if present; otherwise append it."""
    text = as_column(text)
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(concat(text, lit(suffix)))


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map values by exact match, leaving unmapped values unchanged."""
    text = as_column(text)
    return coalesce(*(when(text == old, new) for old, new in mapping.items()), text)


def id_text(value: ColumnOrName) -> Column:
    """Cast an ID to string, stripping the `.0` added when a spreadsheet treats it as numeric."""
    return regexp_replace(as_column(value).cast("string"), r"\.0\z", "")


def _spelled(value: ColumnOrName, null_placeholder: str) -> Column:
    return coalesce(as_column(value).cast("string"), lit(null_placeholder))


def visit_id(
    day: ColumnOrName, customer: ColumnOrName, store_code: ColumnOrName
) -> Column:
    """Build the customer-day key `<day>_<customer>_<store code>`; null if the customer is null."""
    separator = lit("_")
    return concat(
        _spelled(day, MISSING_TIME),
        separator,
        customer,
        separator,
        _spelled(store_code, MISSING_VALUE),
    )


def reservation_id(
    start: ColumnOrName, event_id: ColumnOrName, customer: ColumnOrName
) -> Column:
    """Build the composite key `<start>_<session>_<customer>`; never null."""
    return concat_ws(
        "_",
        _spelled(start, MISSING_TIME),
        _spelled(event_id, MISSING_VALUE),
        _spelled(customer, MISSING_VALUE),
    )
