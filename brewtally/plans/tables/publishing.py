"""Publish a cleaned feed along with its quarantine table and unmapped store report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from brewtally.operators.stores import count_unmapped_store_names
from brewtally.operators.validation import RowValidation
from brewtally.session import run_concurrently
from brewtally.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_NAMES_IN_WARNING = 20


class RejectedRowsError(ValueError):
    """Raised when rows fail validation in strict mode."""

    def __init__(self, table: str, count: int):
        super().__init__(
            f"{table} has {count} rejected rows; see {quarantine_table_name(table)}"
        )
        self.count = count


@dataclass(frozen=True)
class CleanFeed:
    """A feed's cleaned rows, its validation result, and whether it looks up store codes by name.

    `trace` adds any available source metadata to the rejected rows.
    """

    rows: DataFrame
    screening: RowValidation | None = None
    looks_up_stores: bool = False
    dated_by: str | None = None
    trace: Callable[[DataFrame], DataFrame] = lambda rejected_df: rejected_df


def quarantine_table_name(table: str) -> str:
    return f"quarantine/{table}"


def file_quarantine_table_name(name: str) -> str:
    return quarantine_table_name(f"{name}_files")


def unmapped_stores_table_name(table: str) -> str:
    return f"unmapped_stores/{table}"


def write_quarantine(
    warehouse: Warehouse, table: str, feed: CleanFeed, strict: bool = False
) -> None:
    """Overwrite the quarantine table with the rejected rows. If `strict`, raise if any exist."""
    if feed.screening is None:
        return
    rejected_df = warehouse.overwrite(
        quarantine_table_name(table), feed.trace(feed.screening.rejected)
    )
    if strict and (count := rejected_df.count()):
        raise RejectedRowsError(table, count)


def log_unreadable_files(files: DataFrame) -> None:
    """Log the (file_path, reason) of unreadable files, for use when they are not quarantined."""
    if first_files := files.orderBy("file_path").take(MAX_NAMES_IN_WARNING):
        summary = ", ".join(f"{path} ({reason})" for path, reason in first_files)
        logger.warning("%d files were left out: %s", files.count(), summary)


def report_unmapped_stores(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Write store names with no matching code to a report table and log the most frequent."""
    unmapped_df = warehouse.overwrite(
        unmapped_stores_table_name(table), count_unmapped_store_names(df)
    )
    if top_unmapped := unmapped_df.orderBy(desc("row_count"), "store").take(
        MAX_NAMES_IN_WARNING
    ):
        summary = ", ".join(f"{name!r} ({count} rows)" for name, count in top_unmapped)
        logger.warning(
            "%s: no store code for %s; see %s",
            table,
            summary,
            unmapped_stores_table_name(table),
        )


def write_with_quarantine(
    warehouse: Warehouse,
    table: str,
    feed: CleanFeed,
    strict: bool,
    write_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Write a feed and its quarantine concurrently. If `strict`, fail first on any rejected rows."""
    if strict:
        write_quarantine(warehouse, table, feed, strict=True)
        return write_fn()
    return run_concurrently(
        warehouse.spark, [write_fn, lambda: write_quarantine(warehouse, table, feed)]
    )[0]


def publish_feed(
    warehouse: Warehouse, table: str, feed: CleanFeed, strict: bool = False
) -> DataFrame:
    """Overwrite a table with a feed's cleaned rows and return it as read back from storage."""
    published_df = write_with_quarantine(
        warehouse,
        table,
        feed,
        strict,
        lambda: warehouse.overwrite(table, feed.rows, feed.dated_by),
    )
    if feed.looks_up_stores:
        report_unmapped_stores(warehouse, table, published_df)
    return published_df
