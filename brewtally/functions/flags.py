"""Summable 0/1 flags for booking statuses, and the award points derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from brewtally.functions import ColumnOrName, as_column

# Status values from the booking system, and the published flag column for each.
ATTENDED = "参加"
PLANNED = "参加予定"
CANCELLED = "キャンセル"
NO_SHOW = "無断欠席"
STATUS_BY_FLAG = {
    "attendance": ATTENDED,
    "planned_attendance": PLANNED,
    "cancell": CANCELLED,
    "no_show": NO_SHOW,
}
STATUS_FLAGS = tuple(STATUS_BY_FLAG)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def booking_flags(status: ColumnOrName, cancel_note: ColumnOrName) -> dict[str, Column]:
    """Return four mutually exclusive flags. A cancel note only overrides a planned status."""
    status = as_column(status)
    note = as_column(cancel_note)
    resolved_status = when(
        (status == PLANNED) & note.isin(CANCELLED, NO_SHOW), note
    ).otherwise(status)
    return {
        name: flag(resolved_status == value) for name, value in STATUS_BY_FLAG.items()
    }


def points(count: ColumnOrName, priority: ColumnOrName = "pickup_flag") -> Column:
    """Compute award points as `count * (priority + 1)`."""
    return as_column(count) * (as_column(priority) + 1)
