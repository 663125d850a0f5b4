"""Test jobs that load exported files against reference SQL over feeds parsed in pure Python."""

import json
import re

import pyarrow.parquet as pq
import pytest

from brewtally.plans.ingest.export_loads import (
    reservation_workbook_load,
    shift_form_load,
)
from brewtally.plans.refresh.run import refresh_from_exports
from brewtally.plans.steps.files import form_definition_scan, worksheet_scan
from brewtally.sources import csv_files, schemas
from brewtally.sources.exports import CLUB_TAB, EXCLUSION_TAB
from brewtally.sources.feeds import FeedUnavailableError
from tests.building import inbox, page_break, question, write_feeds
from tests.comparing import assert_rows, run_reference_sql, to_sorted_tuples
from tests.plain_files import as_archive_rows, read_file_table, parse_records, whole


@pytest.fixture(scope="module")
def packed(sample):
    return sample("sf0.01")


@pytest.fixture(scope="module")
def files(packed):
    return {**read_file_table(packed), **read_file_table(packed, "export_files")}


def filled(records, headers):
    return [row for row in records if any(row[name] for name in [*headers, "others"])]


def tab(files, workbook, index_or_title, headers):
    pattern = (
        f"{index_or_title}_.*"
        if isinstance(index_or_title, int)
        else rf"\d+_{index_or_title}"
    )
    folders = {path.rpartition("/")[0] for path in files}
    tab_paths = sorted(
        path for path in folders if re.fullmatch(f"sheets/{workbook}/{pattern}", path)
    )
    tabs = (
        parse_records(files, csv_files.CsvFolder(path, headers, ["utf-8"]))
        for path in tab_paths
    )
    return filled([row for records in tabs for row in records], headers)


def reference_responses(files):
    for path in sorted(
        path for path in files if re.fullmatch(r"forms/[^/]*\.json", path)
    ):
        try:
            page = json.loads(files[path])
        except ValueError:
            continue
        for response in page.get("responses", []):
            answers = [
                {
                    "question_id": key,
                    "text_answers": [text.get("value") for text in texts],
                }
                for key, answer in response.get("answers", {}).items()
                for texts in [answer.get("textAnswers", {}).get("answers", [])]
            ]
            metadata = {
                "response_id": response["responseId"],
                "create_time": response["createTime"],
            }
            yield {**metadata, "answers": answers, "file_path": path}


def reference_item(item_no, item):
    if item.get("pageBreakItem") is not None:
        return {**page_break(item.get("title")), "item_no": item_no}
    if item.get("questionItem") is None:
        return {"title": item.get("title"), "is_page_break": False, "item_no": item_no}
    question_id = item["questionItem"].get("question", {}).get("questionId")
    return {**question(question_id, item.get("title")), "item_no": item_no}


@pytest.fixture(scope="module")
def rows(files, packed):
    def read_archive_and_live_rows(folder):
        archive = as_archive_rows(parse_records(files, folder))
        live = as_archive_rows(tab(files, folder.name, 0, folder.headers), len(archive))
        return archive + [{**row, "origin": "live"} for row in live]

    goal_headers = [schemas.MONTHLY_GOAL_HEADERS, *[schemas.DAILY_GOAL_HEADERS] * 2]
    goals = [
        {**row, "tab_no": tab_no}
        for tab_no, headers in enumerate(goal_headers)
        for row in tab(files, "goals", tab_no, headers)
    ]
    views = filled(parse_records(files, csv_files.VIEW_FILES), schemas.VIEW_HEADERS)
    sheets = {
        "excluded_sessions": tab(
            files, "reservations", EXCLUSION_TAB, schemas.EXCLUSION_HEADERS
        ),
        "clubs": tab(files, "reservations", CLUB_TAB, schemas.CLUB_HEADERS),
        "brochure_actions": tab(files, "brochures", 0, schemas.BROCHURE_HEADERS),
        "store_goals": goals,
        # Records with an unparseable store code are rejected; emulate this with an invalid count.
        "video_views": [
            (
                {**row, "viewing": "?"}
                if row["store_code"] and whole(row["store_code"]) is None
                else row
            )
            for row in views
        ],
    }
    items = json.loads(files["form_definition.json"])["items"]
    first_response_by_id = {
        row["response_id"]: row for row in reversed([*reference_responses(files)])
    }
    return {
        **{feed: as_archive_rows(records) for feed, records in sheets.items()},
        "drink_orders": read_archive_and_live_rows(csv_files.ORDER_FILES),
        "reservations": read_archive_and_live_rows(csv_files.RESERVATION_FILES),
        "company_sessions": read_archive_and_live_rows(csv_files.SESSION_FILES),
        "form_items": [
            reference_item(item_no, item) for item_no, item in enumerate(items)
        ],
        "form_responses": list(first_response_by_id.values()),
        "stores": pq.read_table(f"{packed}/stores.parquet").to_pylist(),
    }


@pytest.fixture(scope="module")
def plain(spark, rows, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("plain"), **rows)


def test_refresh_without_files_fails_or_skips_every_table(spark, feeds):
    statuses = ["failed"] * 8 + ["skipped"] * 4
    summary_df = refresh_from_exports(spark, feeds()).drop("table_name")
    assert_rows(summary_df, "", [(status, None, None, None) for status in statuses])


def test_workbook_load_matches_live_reservation_feed(spark, packed, rows, feeds):
    live = [row for row in rows["reservations"] if row["origin"] == "live"]
    lookups = {name: rows[name] for name in ("stores", "clubs", "excluded_sessions")}
    reference_rows = run_reference_sql(
        "reservation_table", feeds(reservations=live, **lookups)
    ).to_pylist()
    loaded_df = reservation_workbook_load(spark, packed)
    expected = [{**rows["reservations"][row["seq"]], **row} for row in reference_rows]
    assert_rows(
        loaded_df,
        "",
        [tuple(row[name] for name in loaded_df.columns) for row in expected],
    )


def test_shift_reports_include_only_answers_for_their_store(spark, packed, rows, plain):
    questions = sorted(to_sorted_tuples(run_reference_sql("form_questions", plain)))
    responses = {row["response_id"]: row for row in rows["form_responses"]}

    def get_path_and_answers(report):
        response = responses[report["response_id"]]
        answers = {
            a["question_id"]: [*a["text_answers"], ""][0] or ""
            for a in response["answers"]
        }
        store_questions = [
            q for q in questions if q[3] == report["store_code"] and q[1] in answers
        ]
        return response["file_path"], [
            f"{title or ''}={answers[key]}" for _, key, title, _ in store_questions
        ]

    reports = run_reference_sql("shift_report_table", plain).to_pylist()
    assert_rows(
        shift_form_load(spark, packed),
        "",
        [(*row.values(), *get_path_and_answers(row)) for row in reports],
    )


def test_worksheet_scan_selects_tabs_by_index_and_title(spark, packed, files):
    expected = [
        (
            str(selector),
            row["file_path"],
            row["row_no"],
            [f"{k}={v}" for k, v in row["others"].items()],
        )
        for selector in (0, EXCLUSION_TAB, CLUB_TAB)
        for row in tab(files, "reservations", selector, {})
    ]
    assert_rows(worksheet_scan(spark, packed), "", expected)


def test_form_definition_is_parsed(spark, packed, rows):
    expected = [
        (row["item_no"], row["title"], row["is_page_break"])
        for row in rows["form_items"]
    ]
    assert_rows(
        form_definition_scan(spark, packed), "item_no title is_page_break", expected
    )


def test_missing_tab_or_malformed_form_definition_raises(spark, feeds):
    # These invalid exports are synthetic test data.
    invalid_exports = {"form_definition.json": '{"items": [{"title": 1}]}'}
    for name in ("00_一覧", f"1_{EXCLUSION_TAB}", f"2_{CLUB_TAB}"):
        invalid_exports[f"sheets/reservations/{name}/a.csv"] = ""
    source = feeds(export_files=inbox(invalid_exports))
    with pytest.raises(FeedUnavailableError, match="tab 0"):
        reservation_workbook_load(spark, source)
    with pytest.raises(FeedUnavailableError, match="malformed"):
        shift_form_load(spark, source)
