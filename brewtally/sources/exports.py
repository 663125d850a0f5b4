"""Raw feeds assembled directly from exported files.

    orders/  reservations/  sessions/       archive CSV files
    views/                                  exported tabs of video views
    forms/                                  JSON pages of form responses
    form_definition.json                    the form's definition
    sheets/<workbook>/<position>_<title>/   CSV part files of live tabs, lists, brochures and goals
    stores.csv or stores.parquet            the store list

The files may also be stored in the `inbox_files` and `export_files` tables. Arrival order is
archive before live, then file path, then row number. A feed is unavailable if any of its folders
or tabs has no files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass, field
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    explode,
    lit,
    map_keys,
    regexp_substr,
    shiftleft,
    shiftright,
    spark_partition_id,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from brewtally.filesystem import Folder
from brewtally.functions.numbers import parse_whole
from brewtally.operators.dedup import keep_first
from brewtally.operators.joins import skew_safe_join, stack
from brewtally.operators.sequences import BlockSpec, with_row_number
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.session import collect_bounded, materialize, run_concurrently
from brewtally.sources import csv_files, schemas
from brewtally.sources.csv_files import (
    CsvFolder,
    CsvScan,
    describe_csv,
    is_worksheet,
    scan_csv,
    cast_id_columns,
)
from brewtally.sources.feeds import Feeds, FeedUnavailableError, ParquetFeeds
from brewtally.sources.files import (
    is_csv_in,
    read_skipped_files,
    read_files,
    stream_files,
)
from brewtally.sources.form_files import (
    DEFINITION_FILE,
    FORMS_FOLDER,
    filter_page_files,
    read_form_definition,
    scan_pages,
)

T = TypeVar("T")

# The titles of the two list tabs in the reservation workbook.
EXCLUSION_TAB = "カウント対象外Meetup"
CLUB_TAB = "部活ID"

SHEETS_FOLDER = "sheets"
SHEET_ENCODINGS = ("utf-8",)
MAX_ADDED_COLUMNS = 1000

# Source folders of the feeds that are optional for a store chain.
_OPTIONAL_FOLDERS = {
    "video_views": "views",
    "brochure_actions": f"{SHEETS_FOLDER}/brochures",
    "store_goals": f"{SHEETS_FOLDER}/goals",
}

# `seq` is bit-packed as (archive or sheet, file, row); a file of at most 2 GB has under 2**31 rows.
_ROW_BITS = 31
_FIRST_SHEET_FILE = 1 << 30


@dataclass(frozen=True)
class ExportOptions:
    """Options for reading exported files.

    `header_aliases` maps a header in `schemas` to the one used in the files. If `strict`, an
    unreadable file or a tab with a missing header makes its feed unavailable; otherwise the file
    is skipped or the missing column is null. `added_columns` passes through unknown columns.
    """

    header_aliases: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    added_columns: bool = False


@dataclass(frozen=True)
class AssembledFeed:
    """A feed's parsed rows, unreadable files and rejected records."""

    rows: DataFrame
    unreadable: DataFrame | None = None
    refused: DataFrame | None = None

    @classmethod
    def of(cls, *parts: AssembledFeed) -> AssembledFeed:
        return cls(
            stack(part.rows for part in parts), stack(part.unreadable for part in parts)
        )

    def marked(self, column: str, value: object) -> AssembledFeed:
        return AssembledFeed(
            self.rows.withColumn(column, lit(value)), self.unreadable, self.refused
        )


class ExportedFeeds(Feeds):
    """Feeds read from a folder of exports. Each file is decoded once and cached for all callers."""

    def __init__(
        self, spark: SparkSession, folder: str, options: ExportOptions = ExportOptions()
    ):
        super().__init__(spark)
        self._folder = Folder(spark, folder)
        self._tables = ParquetFeeds(spark, folder)
        self._options = options
        self._scope = copy_context()
        self._made: dict[str, object] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)
        self._assemblers: dict[str, Callable[[], AssembledFeed]] = {
            "drink_orders": lambda: self._archive_and_live(csv_files.ORDER_FILES),
            "reservations": lambda: self._archive_and_live(csv_files.RESERVATION_FILES),
            "company_sessions": lambda: self._archive_and_live(csv_files.SESSION_FILES),
            "excluded_sessions": lambda: self.tab(
                "reservations", EXCLUSION_TAB, schemas.EXCLUSION_HEADERS
            ),
            "clubs": lambda: self.tab("reservations", CLUB_TAB, schemas.CLUB_HEADERS),
            "video_views": self._views,
            "brochure_actions": lambda: self.tab(
                "brochures", 0, schemas.BROCHURE_HEADERS
            ),
            "store_goals": self._goals,
            "stores": self._stores,
            "form_items": self._form,
            "form_responses": self._responses,
            "inbox_files": lambda: AssembledFeed(self._files("inbox_files")),
            "export_files": lambda: AssembledFeed(self._files("export_files")),
        }

    def _once(self, key: str, factory: Callable[[], T]) -> T:
        """Memoize `factory` for this instance's lifetime, regardless of which job calls first."""
        with self._locks[key]:
            if key not in self._made:
                self._made[key] = self._scope.copy().run(factory)
        return self._made[key]

    def _feed(self, feed: str) -> AssembledFeed:
        return self._once(feed, self._assemblers[feed])

    def has(self, feed: str) -> bool:
        prefix = _OPTIONAL_FOLDERS.get(feed)
        return prefix is None or not self._under(prefix).isEmpty()

    def read(self, feed: str) -> DataFrame:
        rows = self._feed(feed).rows
        schema_columns = StructType.fromDDL(schemas.FEED_SCHEMAS[feed]).names
        return rows if feed == "form_responses" else rows.select(*schema_columns)

    def read_with_added_columns(self, feed: str) -> DataFrame:
        rows = self._feed(feed).rows
        schema_columns = self.read(feed).columns
        if not (self._options.added_columns and "unknown_cells" in rows.columns):
            return rows.select(*schema_columns)
        headers = rows.select(explode(map_keys("unknown_cells"))).distinct()
        added_columns = [
            try_element_at("unknown_cells", lit(header)).alias(header)
            for (header,) in sorted(
                collect_bounded(headers, MAX_ADDED_COLUMNS, "added columns")
            )
            if header and header.lower() not in schema_columns
        ]
        return rows.select(*schema_columns, *added_columns)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        if feed == "inbox_files" and not self._tables.has(feed):
            return stream_files(self.spark, self._folder.uri, files_per_batch)
        return super().stream(feed, files_per_batch)

    def unstreamed_files(self) -> DataFrame:
        return read_skipped_files(self.spark, self._folder.uri)

    def unreadable_files(self, feed: str) -> DataFrame | None:
        return self._feed(feed).unreadable

    def trace(self, feed: str, rejected: DataFrame) -> DataFrame:
        if "seq" in rejected.columns:
            lineage_columns = {
                "file_no": shiftright("seq", _ROW_BITS),
                "row_no": col("seq") % (1 << _ROW_BITS),
            }
            files = self._feed(feed).rows.select("file_no", "file_path").distinct()
            rejected = skew_safe_join(
                rejected.withColumns(lineage_columns), files, ["file_no"]
            )
        read_rejects = self._feed(feed).refused
        return (
            rejected if read_rejects is None else stack([rejected, read_rejects])
        ).drop("file_no")

    def _files(self, table: str, prefix: str = "") -> DataFrame:
        if self._tables.has(table):
            return self._tables.read(table).filter(col("file_path").startswith(prefix))
        return read_files(self.spark, self._folder.uri, prefix)

    def _under(self, prefix: str) -> DataFrame:
        is_export = prefix.startswith(SHEETS_FOLDER) or prefix == DEFINITION_FILE
        return self._files("export_files" if is_export else "inbox_files", prefix)

    @staticmethod
    def _required(files: DataFrame, description: str) -> DataFrame:
        if files.isEmpty():
            raise FeedUnavailableError(f"found no file for {description}")
        return files

    def _file_numbers(self) -> DataFrame:
        """Assign each path a `file_no` within its archive folder or workbook via range partitions."""

        def assign_file_numbers() -> DataFrame:
            path_dfs = (
                self._files(table).select("file_path") for table in schemas.FILE_TABLES
            )
            is_sheet = col("file_path").startswith(f"{SHEETS_FOLDER}/")
            folder = regexp_substr("file_path", lit(f"(?:{SHEETS_FOLDER}/)?[^/]+"))
            paths = stack(path_dfs).distinct().orderBy("file_path")
            partitioned = paths.withColumns(
                {"range": spark_partition_id(), "folder": folder}
            )
            blocks = BlockSpec(col("range"))
            ranked = with_row_number(
                materialize(partitioned), ["folder"], ["file_path"], blocks, "place"
            )
            file_no = col("place") + when(is_sheet, _FIRST_SHEET_FILE).otherwise(0)
            return materialize(ranked.select("file_path", file_no.alias("file_no")))

        return self._once("file numbers", assign_file_numbers)

    def _in_arrival_order(self, records: DataFrame) -> DataFrame:
        return skew_safe_join(
            cast_id_columns(records), self._file_numbers(), ["file_path"]
        ).withColumns(
            {
                "seq": shiftleft(col("file_no").cast("long"), _ROW_BITS)
                + col("row_no"),
                "file_name": substring_index("file_path", "/", -1),
            }
        )

    def _spelled(self, headers: Mapping[str, str]) -> dict[str, str]:
        aliases = self._options.header_aliases
        return {
            column: aliases.get(header, header) for column, header in headers.items()
        }

    def _tolerated(self, invalid_files: DataFrame) -> DataFrame:
        for file_path, reason in invalid_files.take(1) if self._options.strict else ():
            raise FeedUnavailableError(f"{file_path}: {reason}")
        return invalid_files

    def _scan_folder(self, folder: CsvFolder) -> CsvScan:
        files = self._required(
            self._under(folder.name).filter(is_csv_in(folder.name)), folder.name
        )
        return scan_csv(files, self._spelled(folder.headers), folder.encodings)

    def tab(
        self,
        workbook: str,
        tab: int | str,
        headers: Mapping[str, str],
        optional: Sequence[str] = (),
    ) -> AssembledFeed:
        """Read the non-blank records from all files of the tab with the given position or title."""
        folder, headers = f"{SHEETS_FOLDER}/{workbook}", self._spelled(headers)
        files = self._under(folder).filter(is_worksheet(folder, tab))
        self._required(files, f"tab {tab} of {folder}")
        required = lit(
            [header for column, header in headers.items() if column not in optional]
        )
        actual = describe_csv(col("file_bytes"), lit(list(SHEET_ENCODINGS)))["header"]
        missing = array_join(array_except(required, actual), ", ")
        header_errors = files.select(
            "file_path", concat(lit("lacks the headers "), missing)
        )
        self._tolerated(header_errors.filter(missing != ""))
        scan = scan_csv(files, headers, SHEET_ENCODINGS)
        unreadable = self._tolerated(scan.undecodable)
        return AssembledFeed(self._in_arrival_order(scan.filled_records), unreadable)

    def _archive_and_live(self, folder: CsvFolder) -> AssembledFeed:
        scan, live = run_concurrently(
            self.spark,
            [
                lambda: self._scan_folder(folder),
                lambda: self.tab(folder.name, 0, folder.headers),
            ],
        )
        archive = AssembledFeed(
            self._in_arrival_order(scan.records), self._tolerated(scan.undecodable)
        )
        live = live.marked("origin", schemas.LIVE).marked("file_name", None)
        return AssembledFeed.of(archive.marked("origin", schemas.ARCHIVE), live)

    def _views(self) -> AssembledFeed:
        scan = self._scan_folder(csv_files.VIEW_FILES)
        validation = RowValidation(
            scan.filled_records, {"store_code": ColumnRule(parse_whole)}
        )
        return AssembledFeed(
            self._in_arrival_order(validation.accepted),
            self._tolerated(scan.undecodable),
            cast_id_columns(validation.rejected.drop("unknown_cells")),
        )

    def _goals(self) -> AssembledFeed:
        def make_tab_reader(tab: int, headers: Mapping[str, str], *optional: str):
            return lambda: self.tab("goals", tab, headers, optional).marked(
                "tab_no", tab
            )

        monthly_reader = make_tab_reader(
            schemas.MONTHLY_GOAL_TAB, schemas.MONTHLY_GOAL_HEADERS
        )
        daily_readers = (
            make_tab_reader(tab, schemas.DAILY_GOAL_HEADERS, "store_code")
            for tab in schemas.DAILY_GOAL_TABS
        )
        return AssembledFeed.of(
            *run_concurrently(self.spark, [monthly_reader, *daily_readers])
        )

    def _stores(self) -> AssembledFeed:
        if self._tables.has("stores"):
            return AssembledFeed(self._tables.read("stores"))
        file = read_files(self.spark, self._folder.uri, "stores.csv")
        scan = scan_csv(file, self._spelled(schemas.STORE_HEADERS), SHEET_ENCODINGS)
        return AssembledFeed(
            self._required(cast_id_columns(scan.filled_records), "the store list")
        )

    def _form(self) -> AssembledFeed:
        file = self._under(DEFINITION_FILE).filter(col("file_path") == DEFINITION_FILE)
        return AssembledFeed(
            read_form_definition(self._required(file, "the form definition"))
        )

    def _responses(self) -> AssembledFeed:
        scan = scan_pages(
            self._required(filter_page_files(self._under(FORMS_FOLDER)), FORMS_FOLDER)
        )
        rules = dict.fromkeys(["response_id", "create_time"], ColumnRule(required=True))
        validation = RowValidation(scan.responses, rules)
        deduped = keep_first(
            validation.accepted, ["response_id"], ["file_path", "response_no"]
        )
        return AssembledFeed(
            materialize(deduped), self._tolerated(scan.malformed), validation.rejected
        )
