"""Read and write steps with minimal transformation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    explode,
    lit,
    map_entries,
    transform,
)

from brewtally.filesystem import Folder
from brewtally.functions.aggregates import row_count
from brewtally.functions.numbers import zero_if_null
from brewtally.operators.joins import stack
from brewtally.plans.refresh.period_close import ensure_published
from brewtally.plans.refresh.store_sheets import (
    export_store_sheets,
    read_sheet_dimensions,
    sheets_folder,
)
from brewtally.plans.tables.brochures import BROCHURE_TABLE
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.publishing import log_unreadable_files
from brewtally.policy import CATALOG_NAMESPACE
from brewtally.session import discarding_steps, run_concurrently
from brewtally.sinks.warehouse import (
    CatalogDestination,
    Destination,
    Warehouse,
    qualified_name,
)
from brewtally.sources import ParquetFeeds, Source, open_exports, open_feeds
from brewtally.sources.csv_files import (
    ORDER_FILES,
    RESERVATION_FILES,
    detect_file_encoding,
)
from brewtally.sources.exports import CLUB_TAB, EXCLUSION_TAB
from brewtally.sources.form_files import scan_pages
from brewtally.sources.schemas import FEED_SCHEMAS, FILE_TABLES


def csv_folder_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the reservation CSV records as strings, unioned by header name."""
    scan = RESERVATION_FILES.scan(open_feeds(spark, source).read("inbox_files"))
    log_unreadable_files(scan.undecodable)
    return scan.records


def csv_encoding_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first encoding that decodes each order file, or null if none does."""
    files = ORDER_FILES.own_files(open_feeds(spark, source).read("inbox_files"))
    encoding = detect_file_encoding(col("file_bytes"), ORDER_FILES.encodings)
    return files.select("file_path", encoding.alias("encoding"))


def worksheet_scan(
    spark: SparkSession,
    source: Source,
    workbook: str = "reservations",
    tabs: Sequence[int | str] = (0, EXCLUSION_TAB, CLUB_TAB),
) -> DataFrame:
    """Read tabs by index or title, listing each record's non-empty cells as `header=value`."""
    feeds = open_exports(spark, source)
    scans = run_concurrently(
        spark, [partial(feeds.tab, workbook, tab, {}) for tab in tabs]
    )
    log_unreadable_files(stack(scan.unreadable for scan in scans))
    cells = transform(
        map_entries("unknown_cells"),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    records = stack(
        scan.rows.withColumn("tab", lit(str(tab))) for tab, scan in zip(tabs, scans)
    )
    return records.select("tab", "file_path", "row_no", cells.alias("cells"))


def form_responses_scan(spark: SparkSession, source: Source) -> DataFrame:
    """List the responses from all response pages in the inbox, with their answer counts."""
    scan = scan_pages(open_feeds(spark, source).read("inbox_files"))
    log_unreadable_files(scan.malformed)
    responses = scan.responses
    answer_count = zero_if_null(array_size("answers")).cast("long")
    return responses.withColumn("answer_count", answer_count).drop("answers")


def count_answers_per_question(responses: DataFrame) -> DataFrame:
    question_ids = responses.select(explode("answers.question_id").alias("question_id"))
    return question_ids.groupBy("question_id").agg(row_count("answer_count"))


def form_definition_scan(spark: SparkSession, source: Source) -> DataFrame:
    """List the items in the form's JSON definition, with their raw answer counts."""
    feeds = open_exports(spark, source)
    columns = ["item_no", "title", "is_page_break"]
    items = feeds.read("form_items").select(
        *columns, "question_item.question.question_id"
    )
    joined = items.join(
        count_answers_per_question(feeds.read("form_responses")), "question_id", "left"
    )
    return joined.select(
        *columns, "question_id", zero_if_null("answer_count").alias("answer_count")
    )


def store_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """List the stores, each with the number of raw order rows that match its name exactly."""
    feeds = open_feeds(spark, source)
    order_counts = (
        feeds.read("drink_orders").groupBy("store").agg(row_count("order_rows"))
    )
    joined = feeds.read("stores").join(order_counts, "store", "left")
    return joined.select(
        "store_code", "store", zero_if_null("order_rows").alias("order_rows")
    )


def published_table_scan(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    namespace: str = CATALOG_NAMESPACE,
) -> DataFrame:
    """Query the catalog's brochure table for each store's request count and last request time."""
    catalog = CatalogDestination(Warehouse(spark, destination).root.uri, namespace)
    ensure_published(spark, source, catalog, BROCHURE_TABLE).register(
        BROCHURE_TABLE, namespace
    )
    return spark.sql(
        "SELECT store_code, count(*) AS requests, max(requested_at) AS last_requested_at"
        f" FROM {qualified_name(namespace, BROCHURE_TABLE)} GROUP BY store_code"
    )


def overwrite_sink(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Overwrite `current_sessions` with the latest version of each session and read it back."""
    sessions = CleanTables(spark, source).current_sessions
    return Warehouse(spark, destination).overwrite("current_sessions", sessions)


@discarding_steps()
def parquet_snapshot(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Save the raw feeds as Parquet so that later jobs can skip decoding the exports.

    The destination can then be used as a source. Any existing snapshot there is overwritten.
    Raises ValueError if the feeds are being read from the destination itself.
    """
    feeds = open_feeds(spark, source)
    folder = Warehouse(spark, destination).root
    names = [
        name for name in FEED_SCHEMAS if name not in FILE_TABLES and feeds.has(name)
    ]

    def write_feed(name: str) -> None:
        df = feeds.read_with_added_columns(name)
        path = folder / f"{name}.parquet"
        if any(
            Folder(spark, unquote(uri)).uri.startswith(path)
            for uri in df.inputFiles()[:1]
        ):
            raise ValueError(f"a snapshot cannot replace its own source {path}")
        df.write.parquet(path, "overwrite")

    run_concurrently(spark, [partial(write_feed, name) for name in names])
    snapshot = ParquetFeeds(spark, folder.uri)
    return stack(
        snapshot.read(name).agg(lit(name).alias("feed"), row_count("row_count"))
        for name in names
    )


def partitioned_export(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Export the store sheets, then read back the row and column counts of each."""
    folder = sheets_folder(Warehouse(spark, destination))
    export_store_sheets(open_feeds(spark, source), folder)
    return read_sheet_dimensions(spark, folder)
