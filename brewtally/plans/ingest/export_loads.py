"""Ingestion of the booking workbook and shift form exports."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, concat, lit, transform

from brewtally.operators.joins import stack
from brewtally.plans.refresh.store_sheets import with_store_answers
from brewtally.plans.tables.forms import form_questions
from brewtally.plans.tables.publishing import file_quarantine_table_name, publish_feed
from brewtally.plans.tables.reservations import (
    clean_reservations,
    drop_excluded,
    to_published_schema,
)
from brewtally.plans.tables.shift_reports import (
    SHIFT_REPORT_COLUMNS,
    clean_shift_reports,
    read_common_fields,
)
from brewtally.session import discarding_steps, run_concurrently
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_exports
from brewtally.sources.csv_files import FILE_ORDER
from brewtally.sources.schemas import LIVE, RESERVATION_HEADERS

RESERVATION_WORKBOOK = "reservation_workbook"
SHIFT_FORM_REPORTS = "shift_form_reports"


@discarding_steps()
def reservation_workbook_load(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Load bookings from the workbook's first tab, applying the exclusion and club lookup tabs.

    A missing tab is an error. Undecodable files and rejected records are quarantined.
    """
    feeds = open_exports(spark, source)
    warehouse = Warehouse(spark, destination)
    lookup_feeds = ("excluded_sessions", "clubs")
    read_live_tab = partial(feeds.tab, "reservations", 0, RESERVATION_HEADERS)
    live_tab, excluded_sessions, clubs = run_concurrently(
        spark, [read_live_tab, *(partial(feeds.read, name) for name in lookup_feeds)]
    )
    unreadable_files = stack(
        [live_tab.unreadable, *map(feeds.unreadable_files, lookup_feeds)]
    )
    warehouse.overwrite(
        file_quarantine_table_name(RESERVATION_WORKBOOK), unreadable_files
    )
    raw = live_tab.rows.select(
        *FILE_ORDER, lit(LIVE).alias("origin"), *RESERVATION_HEADERS
    )
    feed = clean_reservations(
        drop_excluded(raw, excluded_sessions), feeds.read("stores"), FILE_ORDER
    )
    feed = to_published_schema(feed, clubs, FILE_ORDER)
    return publish_feed(warehouse, RESERVATION_WORKBOOK, feed)


@discarding_steps()
def shift_form_load(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Load shift reports from the form's JSON, each with its store's answers as `title=answer`.

    An absent or malformed definition is an error. Bad pages and responses are quarantined.
    """
    feeds = open_exports(spark, source)
    warehouse = Warehouse(spark, destination)
    feed = clean_shift_reports(read_common_fields(feeds), feeds.read("stores"))
    malformed_files = feeds.unreadable_files("form_responses")
    warehouse.overwrite(file_quarantine_table_name(SHIFT_FORM_REPORTS), malformed_files)
    formatted_answers = transform(
        "own_answers",
        lambda entry: concat(
            coalesce(entry["title"], lit("")), lit("="), entry["answer"]
        ),
    )
    reports = with_store_answers(
        feed.rows, form_questions(feeds.read("form_items"))
    ).select(
        *SHIFT_REPORT_COLUMNS,
        "file_path",
        array_compact(formatted_answers).alias("own_answers"),
    )
    feed = replace(feed, rows=reports, trace=partial(feeds.trace, "form_responses"))
    return publish_feed(warehouse, SHIFT_FORM_REPORTS, feed)
