"""CSV folder ingestion. Invalid files and records are quarantined without failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, map_entries, sort_array, transform

from brewtally.functions.numbers import parse_whole
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.tables.publishing import (
    CleanFeed,
    file_quarantine_table_name,
    publish_feed,
)
from brewtally.plans.tables.reservations import clean_reservations, to_published_schema
from brewtally.plans.tables.sessions import clean_sessions
from brewtally.plans.tables.views import VIEW_COLUMNS, VIEW_RULES, normalize_views
from brewtally.session import discarding_steps
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.sources.csv_files import (
    FILE_ORDER,
    ORDER_FILES,
    RESERVATION_FILES,
    SESSION_FILES,
    VIEW_FILES,
    CsvFolder,
    CsvScan,
    cast_id_columns,
)
from brewtally.sources.files import require_files

RESERVATION_ARCHIVE = "reservation_archive"
SESSION_ARCHIVE = "session_archive"
VIEWING_SHEETS = "viewing_sheets"


def decode_folder(warehouse: Warehouse, folder: CsvFolder, files: DataFrame) -> CsvScan:
    """Decode a folder's files once, and quarantine those that match none of its encodings."""
    scan = folder.scan(files)
    warehouse.overwrite(file_quarantine_table_name(folder.name), scan.undecodable)
    return scan


def clean_view_records(records: DataFrame) -> CleanFeed:
    """Validate and cast view records, preserving unknown columns as `header=cell` strings."""
    validation = RowValidation(
        records, {**VIEW_RULES, "store_code": ColumnRule(parse_whole)}
    )
    extra_cells = transform(
        map_entries("unknown_cells"),
        lambda cell: concat_ws("=", cell["key"], cell["value"]),
    )
    rows = normalize_views(validation.accepted).select(
        *FILE_ORDER, *VIEW_COLUMNS, sort_array(extra_cells).alias("extra_cells")
    )
    return CleanFeed(rows, validation)


def order_csv_ingest(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    encodings: Sequence[str] = ORDER_FILES.encodings,
) -> DataFrame:
    """Read order files with varying encodings and column orders into one raw table.

    Orders are delivered every day, so a folder without CSV files is an error.
    """
    files = ORDER_FILES.own_files(open_feeds(spark, source).read("inbox_files"))
    require_files(files, f"CSV file in {ORDER_FILES.name}/")
    folder = replace(ORDER_FILES, encodings=encodings)
    return decode_folder(Warehouse(spark, destination), folder, files).records


@discarding_steps()
def reservation_archive_load(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Load the cp932 reservation files into a typed, flagged and enriched table."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    scan = decode_folder(warehouse, RESERVATION_FILES, feeds.read("inbox_files"))
    feed = clean_reservations(
        cast_id_columns(scan.records), feeds.read("stores"), FILE_ORDER
    )
    feed = to_published_schema(feed, feeds.read("clubs"), FILE_ORDER)
    return publish_feed(warehouse, RESERVATION_ARCHIVE, feed)


@discarding_steps()
def session_archive_load(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Load the cp932 company session files into a typed table."""
    warehouse = Warehouse(spark, destination)
    scan = decode_folder(
        warehouse, SESSION_FILES, open_feeds(spark, source).read("inbox_files")
    )
    feed = clean_sessions(cast_id_columns(scan.records), FILE_ORDER)
    return publish_feed(warehouse, SESSION_ARCHIVE, feed)


@discarding_steps()
def viewing_sheet_ingest(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Load exported video view tabs, dropping blank rows and helper columns."""
    warehouse = Warehouse(spark, destination)
    scan = decode_folder(
        warehouse, VIEW_FILES, open_feeds(spark, source).read("inbox_files")
    )
    return publish_feed(
        warehouse, VIEWING_SHEETS, clean_view_records(scan.filled_records)
    )
