"""One shift report sheet per store: the common columns, then that store's own questions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from brewtally.functions.answers import get_answer
from brewtally.functions.times import parse_time
from brewtally.operators.columns import where_present
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.forms import get_answered_question_ids, form_questions
from brewtally.plans.tables.shift_reports import SHIFT_REPORT_COLUMNS
from brewtally.session import keeps_only_result, materialize
from brewtally.sinks.sheets import SHEET_FILE, write_sheets
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.csv_files import describe_csv, scan_csv
from brewtally.sources.files import read_files

STORE_EXPORT = "store_report_export"
REEXPORT_AFTER = datetime(2025, 11, 30)

# Report column -> the header shown to store managers.
DISPLAY_NAMES = {
    "response_id": "responseId",
    "submitted_at": "timestamp",
    "store_code": "店舗番号",
    "store": "店舗",
    "staff_number": "スタッフナンバー",
    "staff_name": "スタッフ名",
    "shift_in_at": "シフトイン日時",
    "customer_count": "接客数",
    "target_count": "対象数",
    "non_announcement": "未告知数",
    "invitation": "誘致数",
}


def sheets_folder(warehouse: Warehouse) -> str:
    return warehouse.root / "store_sheets"


def get_store_questions(form_items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the questions in each store's form section that have at least one answer."""
    answered = form_questions(form_items).join(
        get_answered_question_ids(responses), "question_id", "left_semi"
    )
    return answered.withColumnRenamed("section", "store_code")


def with_store_answers(reports: DataFrame, questions: DataFrame) -> DataFrame:
    """Add an `own_answers` column with each report's store-specific answers, in form order."""
    # Each collected list is bounded by one form section, regardless of the number of reports.
    sorted_questions = sort_array(
        collect_list(struct("item_no", "title", "question_id"))
    )
    by_store = questions.withColumnRenamed("section", "store_code").groupBy(
        "store_code"
    )
    store_questions = by_store.agg(sorted_questions.alias("page"))
    answers = transform(
        coalesce("page", array()),
        lambda item: item.withField(
            "answer", get_answer(item["question_id"])
        ).dropFields("question_id"),
    )
    return reports.join(store_questions, "store_code", "left").withColumn(
        "own_answers", answers
    )


def read_store_reports(feeds: Feeds, reports: DataFrame | None = None) -> DataFrame:
    """Return reports for known stores with store-specific answers. Pass `reports` to reuse cleaned data."""
    reports = (
        CleanTables(feeds.spark, feeds).shift_reports if reports is None else reports
    )
    questions = get_store_questions(
        feeds.read("form_items"), feeds.read("form_responses")
    )
    reports_with_answers = with_store_answers(
        where_present(reports, "store_code"), questions
    )
    return reports_with_answers.select(*SHIFT_REPORT_COLUMNS, "own_answers")


def is_submitted_after(after: datetime | None) -> Column:
    if after is None:
        return lit(True)
    return col("submitted_at") > lit(after.isoformat()).cast("timestamp_ntz")


def write_store_sheets(
    reports: DataFrame, folder: str, after: datetime | None = None
) -> None:
    """Overwrite the sheet of every store that has reports, even if `after` filters them all out."""
    common_headers = lit([DISPLAY_NAMES[column] for column in SHIFT_REPORT_COLUMNS])
    common_cells = array(
        *(col(column).cast("string") for column in SHIFT_REPORT_COLUMNS)
    )
    sheet = col("store_code").alias("sheet")
    header = concat(common_headers, "own_answers.title").alias("cells")
    cells = concat(common_cells, "own_answers.answer").alias("cells")
    sort_cols = ["submitted_at", "response_id"]
    rows = reports.filter(is_submitted_after(after)).select(sheet, cells, *sort_cols)
    write_sheets(reports.select(sheet, header).distinct(), rows, sort_cols, folder)


def explode_answers(reports: DataFrame) -> DataFrame:
    """Explode answers to long format. A report with no store questions yields one row with null answer fields."""
    return reports.select(
        "store_code",
        "response_id",
        "submitted_at",
        "staff_number",
        inline_outer("own_answers"),
    )


def export_store_sheets(
    feeds: Feeds,
    folder: str,
    after: datetime | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    reports = materialize(read_store_reports(feeds, reports))
    write_store_sheets(reports, folder, after)
    return explode_answers(reports.filter(is_submitted_after(after)))


def _with_store_code_from_path(files: DataFrame) -> DataFrame:
    sheets = files.filter(col("file_path").rlike(SHEET_FILE))
    return sheets.withColumn(
        "store_code", substring_index("file_path", ".", 1).try_cast("long")
    )


def read_sheet_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sheets in a folder and return (store_code, report_count, column_count)."""
    files = _with_store_code_from_path(read_files(spark, folder))
    sheet_metadata = files.withColumn(
        "sheet", describe_csv(col("file_bytes"), lit(["utf-8"]))
    )
    return sheet_metadata.groupBy("store_code").agg(
        F.sum("sheet.record_count").alias("report_count"),
        F.max(size("sheet.header")).cast("long").alias("column_count"),
    )


def _read_earliest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    files = _with_store_code_from_path(read_files(spark, folder))
    scan = scan_csv(files, {"submitted_at": DISPLAY_NAMES["submitted_at"]}, ["utf-8"])
    earliest = F.min(parse_time("submitted_at")).alias("first_submitted_at")
    return _with_store_code_from_path(scan.records).groupBy("store_code").agg(earliest)


def store_report_export(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    after: datetime | None = None,
) -> DataFrame:
    """Write one sheet per store and return one row per exported report and store-specific question."""
    folder = sheets_folder(Warehouse(spark, destination))
    return export_store_sheets(open_feeds(spark, source), folder, after)


@keeps_only_result
def store_report_reexport(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    after: datetime = REEXPORT_AFTER,
) -> DataFrame:
    """Export the full sheets, overwrite them with reports after a cutoff, and compare the two exports."""
    folder = sheets_folder(Warehouse(spark, destination))
    reports = materialize(read_store_reports(open_feeds(spark, source)))
    write_store_sheets(reports, folder)
    counts_before = read_sheet_dimensions(spark, folder).join(
        reports.select("store_code").distinct(), "store_code", "left_semi"
    )
    counts_before = materialize(
        counts_before.selectExpr("store_code", "report_count AS rows_before")
    )
    write_store_sheets(reports, folder, after)
    return (
        counts_before.join(read_sheet_dimensions(spark, folder), "store_code")
        .join(_read_earliest_submissions(spark, folder), "store_code", "left")
        .withColumnRenamed("report_count", "rows_after")
    )
