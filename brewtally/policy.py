"""Business settings for the chain: store scopes and the current reporting cycle."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

# Shared customer key that POS terminals use for anyone without their own card.
GUEST_CARD = "U0000000000"

# Sentinel for a missing store or member in non-nullable columns.
UNKNOWN_ID = 0

# Catalog namespace and table names that dashboards query.
CATALOG_NAMESPACE = "brewtally"
PUBLISHED_NAMES = {
    "order_table": "order",
    "reservation_table": "meetup",
    "shift_report_table": "report_new",
    "daily_goal_table": "goal",
    "monthly_goal_table": "goal_monthly",
    "daily_store_kpis": "daily",
    "monthly_store_kpis": "monthly",
    "user_profiles": "user",
}

FISCAL_FIRST_MONTH = 4
LOCAL_ZONE = "+09:00"


@dataclass(frozen=True)
class StoreScope:
    """A range of store codes with exclusive bounds and optional exclusions."""

    below: int
    above: int | None = None
    excluded: tuple[int, ...] = ()

    def covers(self, column: str = "store_code") -> Column:
        """Return a predicate that can be pushed down to the scan. Null codes never match."""
        code = col(column)
        condition = code < self.below
        if self.above is not None:
            condition &= code > self.above
        if self.excluded:
            condition &= ~code.isin(*self.excluded)
        return condition


# Codes >= 500 are mobile, online, overseas or test stores; 117 and 120 are run by affiliates.
AFFILIATE_STORES = (117, 120)
PUBLISHED_STORES = StoreScope(below=500)
KPI_STORES = StoreScope(below=500, above=0, excluded=AFFILIATE_STORES)


@dataclass(frozen=True)
class Period:
    """A range of whole months, from `start` (inclusive) to `threshold` (exclusive)."""

    start: date
    threshold: date

    @classmethod
    def of_months(cls, first: str, last: str) -> Period:
        """Build a period from inclusive `yyyymm` bounds; raise if malformed or out of order."""
        for month in (first, last):
            if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
                raise ValueError(f"not a month in yyyymm form: {month!r}")
        if last < first:
            raise ValueError(
                f"the last month {last} lies before the first month {first}"
            )
        year_offset, month_index = divmod(int(last[4:]), 12)
        return cls(
            start=date(int(first[:4]), int(first[4:]), 1),
            threshold=date(int(last[:4]) + year_offset, month_index + 1, 1),
        )

    def contains(self, column: str) -> Column:
        return (col(column) >= self.start) & (col(column) < self.threshold)


def fiscal_year_start(day: date) -> date:
    """Return the most recent 1 April on or before `day`."""
    return date(day.year - (day.month < FISCAL_FIRST_MONTH), FISCAL_FIRST_MONTH, 1)


# Default reporting cycle. Jobs never read the system clock, so reruns on the same input are
# deterministic.
RUN_DATE = date(2025, 12, 10)
AWARD_FIRST_MONTH = "202509"
AWARD_LAST_MONTH = "202511"
