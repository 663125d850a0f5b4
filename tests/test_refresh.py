"""End-to-end refresh tests, from exported files to published tables and sheets."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch as patched

import pytest

from brewtally.cli import main
from brewtally.plans.refresh import run
from brewtally.plans.refresh.preview import preview_snapshot
from brewtally.plans.refresh.run import (
    ALL_TABLES,
    RefreshFailedError,
    RefreshOptions,
    refresh,
)
from brewtally.plans.refresh.store_sheets import store_report_export
from brewtally.plans.steps.files import parquet_snapshot
from brewtally.plans.tables import shift_reports
from brewtally.session import get_checkpoint_dir
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources import ExportedFeeds, open_feeds, schemas
from brewtally.sources.exports import ExportOptions
from brewtally.sources.feeds import FeedsWithOutage, FeedUnavailableError
from tests.building import (
    COMMON_QUESTIONS,
    STORES,
    csv_bytes,
    order,
    page_break,
    page_bytes,
    question,
    reservation,
    response,
    session,
    write_feeds,
    write_files,
)
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    run_reference_sql,
    to_sorted_tuples,
)

ROWS = {
    "drink_orders": [
        order(1, "2025/9/1 9:05", drink="①髙"),
        order(2, "2025-08-01", store="OVERSEAS"),
        order(1, "2025-09-01 09:05:00", origin="live", drink="茶"),
        order(3, "10/1/2025", origin="live"),
    ],
    "reservations": [
        reservation(1, 1, club_id="12.0"),
        reservation(1, 2, origin="live"),
        reservation(2, 2, "参加予定", origin="live", event_date="2025/10/5"),
    ],
    "company_sessions": [
        session(1),
        session(2, origin="live"),
        session(None, origin="live"),
    ],
    "excluded_sessions": [{"event_id": 1}],
    "clubs": [
        {"club_id": "12", "club_name": name, "goal_attendance": "3"}
        for name in ("旧", "新")
    ],
    "video_views": [{"view_date": "2025/10/1", "viewing": "3", "store_code": 101}],
    "brochure_actions": [
        {"action_type": "パンフレットがほしい", "acted_at": "2025/9/2", "store": "南店"}
    ],
    "store_goals": [
        {"tab_no": 0, "target_month": "2025/09", "store_code": 101, "du_goal": "30"},
        *(
            {
                "tab_no": tab,
                "target_day": "2025/9/1",
                "store": "北",
                "viewing_goal": "1.5",
            }
            for tab in (1, 2)
        ),
    ],
    "form_items": [
        *COMMON_QUESTIONS,
        page_break("101 北店"),
        question("own", "No.1, 気づき"),
    ],
    "form_responses": [
        response("R2", "2025-09-02T09:00:00Z", "09-02 10:00", own="雨\nでした"),
        response("R1", "2025-09-01T09:00:00Z", "09-01 10:00"),
        response(
            "R3", "2025-09-01T09:00:00Z", "09-01 12:00", store="南店", own="not theirs"
        ),
    ],
}


def exported_files():
    """Serialize the test rows as export files and sheet tabs, keyed by relative path."""

    def build_tab_csv(headers, feed, **filters):
        return csv_bytes(
            headers,
            [*(row for row in ROWS[feed] if filters.items() <= row.items()), {}],
        )

    def to_form_item(row):
        if row["is_page_break"]:
            return {"title": row["title"], "pageBreakItem": {}}
        question_id = row["question_item"]["question"]["question_id"]
        return {
            "title": row["title"],
            "questionItem": {"question": {"questionId": question_id}},
        }

    reversed_headers = dict(reversed(schemas.ORDER_HEADERS.items()))
    return {
        "orders/a.csv": csv_bytes(
            schemas.ORDER_HEADERS, ROWS["drink_orders"][:1], "cp932"
        ),
        "orders/b.CSV": csv_bytes(
            reversed_headers, ROWS["drink_orders"][1:2], "utf-8-sig"
        ),
        "reservations/a.csv": csv_bytes(
            schemas.RESERVATION_HEADERS, ROWS["reservations"][:1], "cp932"
        ),
        "sessions/a.csv": csv_bytes(
            schemas.SESSION_HEADERS, ROWS["company_sessions"][:1], "cp932"
        ),
        "views/a.csv": build_tab_csv(schemas.VIEW_HEADERS, "video_views"),
        "forms/1.json": page_bytes(ROWS["form_responses"], indent=1),
        "forms/2.json": b"{}",
        "form_definition.json": json.dumps(
            {"items": [*map(to_form_item, ROWS["form_items"])]}
        ).encode(),
        "stores.csv": csv_bytes(schemas.STORE_HEADERS, STORES),
        "sheets/orders/0_live/a.csv": build_tab_csv(
            schemas.ORDER_HEADERS, "drink_orders", origin="live"
        ),
        "sheets/reservations/0_live/a.csv": build_tab_csv(
            schemas.RESERVATION_HEADERS, "reservations", origin="live"
        ),
        "sheets/reservations/1_カウント対象外Meetup/a.csv": build_tab_csv(
            schemas.EXCLUSION_HEADERS, "excluded_sessions"
        ),
        "sheets/reservations/10_部活ID/a.csv": build_tab_csv(
            schemas.CLUB_HEADERS, "clubs"
        ),
        "sheets/sessions/0_live/a.csv": build_tab_csv(
            schemas.SESSION_HEADERS, "company_sessions", origin="live"
        ),
        "sheets/brochures/0_taps/a.csv": build_tab_csv(
            schemas.BROCHURE_HEADERS, "brochure_actions"
        ),
        "sheets/goals/0_months/a.csv": build_tab_csv(
            schemas.MONTHLY_GOAL_HEADERS, "store_goals", tab_no=0
        ),
        "sheets/goals/1_old/a.csv": build_tab_csv(
            schemas.DAILY_GOAL_HEADERS, "store_goals", tab_no=1
        ),
        "sheets/goals/2_new/a.csv": build_tab_csv(
            schemas.DAILY_GOAL_HEADERS, "store_goals", tab_no=2
        ),
    }


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("feeds"), **ROWS)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), exported_files())


def tables_with_status(outcomes, *statuses):
    return {outcome.table_name for outcome in outcomes if outcome.status in statuses}


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_cli_runs_job_with_parameters(spark, source, destination):
    assert (
        main(
            [
                "run",
                "table_head",
                source,
                "--set=length=2",
                f"--destination={destination}",
            ]
        )
        == 0
    )
    assert_rows(Warehouse(spark, destination).read("table_head"), "seq", [(1,), (2,)])
    for invalid_args in (
        ["table_head", source, "--set=length=x"],
        ["table_head", source, "--set=a=1"],
        ["nope", source],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["run", *invalid_args])


def test_later_runs_reuse_published_tables(spark, source, feeds, destination):
    main(
        [
            "refresh",
            source,
            destination,
            "--only=order_table",
            "--only=reservation_table",
        ]
    )
    empty_source = feeds()
    warehouse = Warehouse(spark, destination)
    main(
        [
            "refresh",
            empty_source,
            destination,
            "--only=user_profiles",
            "--run-date=2025-12-10",
        ]
    )
    reuse_args = [f"--orders-from={destination}", f"--destination={destination}"]
    main(["run", "hourly_traffic", empty_source, *reuse_args])
    for name in ("user_profiles", "hourly_traffic"):
        assert_same_rows(warehouse.read(name), run_reference_sql(name, source))


def test_snapshot_of_exports_is_readable_as_source(spark, exports, destination):
    counts = dict(to_sorted_tuples(parquet_snapshot(spark, exports, destination)))
    assert counts == {
        "stores": len(STORES),
        **{feed: len(rows) for feed, rows in ROWS.items()},
    }
    order_rows = (
        open_feeds(spark, destination).read("drink_orders").orderBy("seq").collect()
    )
    assert [row.file_name for row in order_rows] == ["a.csv", "b.CSV", None, None]


def test_snapshot_overwrites_destination_but_not_its_own_source(
    spark, source, feeds, destination
):
    parquet_snapshot(spark, feeds(), destination)
    assert (
        dict(to_sorted_tuples(parquet_snapshot(spark, source, destination)))[
            "drink_orders"
        ]
        == 4
    )
    with pytest.raises(ValueError, match="its own source"):
        parquet_snapshot(spark, destination, destination)
    assert open_feeds(spark, destination).read("drink_orders").count() == 4


def test_repeated_refresh_leaves_no_stale_files_or_checkpoints(
    spark, source, destination
):
    def count_files_and_checkpoints():
        checkpoints = Path(get_checkpoint_dir(spark).removeprefix("file:")).glob(
            "brewtally/step-*"
        )
        return len(get_file_mtimes(destination)), len(list(checkpoints))

    run.full_refresh(spark, source, destination)
    initial_counts = count_files_and_checkpoints()
    run.full_refresh(spark, source, destination)
    assert count_files_and_checkpoints() == initial_counts
    assert spark.read.parquet(f"{destination}/order_table").count() == 2


def test_refresh_cleans_forms_once_for_table_and_sheets(spark, source):
    options = RefreshOptions(outputs=["shift_report_table", "store_report_export"])
    original_fn = shift_reports.latest_submissions
    with patched.object(shift_reports, "latest_submissions", wraps=original_fn) as spy:
        outcomes = refresh(open_feeds(spark, source), Warehouse(spark), options)
    assert spy.call_count == 1 and [outcome.row_count for outcome in outcomes] == [3, 3]


def test_preview_skips_unavailable_feed(spark, source):
    profile = preview_snapshot(
        spark, FeedsWithOutage(open_feeds(spark, source), ["video_views"])
    )
    assert {name for (name,) in to_sorted_tuples(profile, "table_name")} == {
        *ALL_TABLES
    } - {"viewing_table"}


def test_exports_support_header_aliases_and_extra_columns(spark, tmp_path):
    folder = write_files(
        tmp_path, {"views/a.csv": "日付,再生数,備考\n2025/9/1,4,手入力".encode()}
    )
    options = ExportOptions({"視聴完了数": "再生数"}, added_columns=True)
    views = ExportedFeeds(spark, folder, options).read_with_added_columns("video_views")
    assert_rows(views, "viewing 備考", [("4", "手入力")])


def test_strict_mode_rejects_tab_with_renamed_header(spark, tmp_path):
    renamed_header_csv = csv_bytes({**schemas.BROCHURE_HEADERS, "acted_at": "時刻"}, [])
    folder = write_files(
        tmp_path, {"sheets/brochures/0_taps/a.csv": renamed_header_csv}
    )
    with pytest.raises(FeedUnavailableError, match="lacks the headers 日時"):
        ExportedFeeds(spark, folder, ExportOptions(strict=True)).read(
            "brochure_actions"
        )


def test_strict_mode_rejects_feed_with_undecodable_file(spark, tmp_path):
    # The undecodable bytes are synthetic test data.
    folder = write_files(tmp_path, {**exported_files(), "orders/c.csv": b"\x81 \x81"})
    with pytest.raises(FeedUnavailableError, match="orders/c.csv"):
        ExportedFeeds(spark, folder, ExportOptions(strict=True)).read("drink_orders")


def test_failed_tables_keep_existing_data_and_block_only_dependents(
    spark, source, feeds, destination
):
    warehouse = Warehouse(spark, destination)
    refresh(open_feeds(spark, source), warehouse)

    def list_table_files(name):
        return sorted(warehouse.read(name).inputFiles())

    previous_files = {
        name: list_table_files(name) for name in ALL_TABLES if warehouse.exists(name)
    }

    def run_failing_refresh(folder, options):
        with pytest.raises(RefreshFailedError) as exc_info:
            refresh(open_feeds(spark, folder), warehouse, options)
        unchanged_tables = {
            name
            for name in previous_files
            if list_table_files(name) == previous_files[name]
        }
        assert unchanged_tables == tables_with_status(
            exc_info.value.outcomes, "failed", "skipped"
        )
        previous_files.update({name: list_table_files(name) for name in previous_files})
        return unchanged_tables

    invalid_order_source = feeds(**{**ROWS, "drink_orders": [order(1, "不明")]})
    assert run_failing_refresh(invalid_order_source, RefreshOptions(strict=True)) == {
        "order_table",
        *run.DERIVED_TABLES,
    }

    # This synthetic corrupt Parquet file does not fail until a task reads it.
    corrupt_views_source = write_files(
        Path(feeds(**ROWS)), {"video_views.parquet/1.parquet": b"cut off"}
    )
    assert run_failing_refresh(corrupt_views_source, RefreshOptions()) == {
        "viewing_table"
    }
    assert "viewing" not in warehouse.read("daily_store_kpis").columns


class SimulatedCrash(BaseException):
    """Simulates the process being killed, bypassing the run's exception handlers."""


def test_store_sheets(spark, source, destination):
    folder = Path(
        write_files(Path(destination, "store_sheets"), {"300.csv": b"another store"})
    )
    header = (
        "responseId,timestamp,店舗番号,店舗,スタッフナンバー,スタッフ名,"
        "シフトイン日時,接客数,対象数,未告知数,誘致数"
    )
    first_row = "R1,2025-09-01 18:00:00,101,北店,7,,2025-09-01 10:00:00,10,8,2,0,\n"
    second_row = (
        'R2,2025-09-02 18:00:00,101,北店,7,,2025-09-02 10:00:00,10,8,2,0,"雨\nでした"\n'
    )
    store_report_export(spark, source, destination)
    assert (folder / "101.csv").read_text(
        "utf-8"
    ) == f'{header},"No.1, 気づき"\n{first_row}{second_row}'
    assert "not theirs" not in (folder / "102.csv").read_text("utf-8")

    store_report_export(spark, source, destination, after=datetime(2025, 9, 1, 18))
    assert (folder / "101.csv").read_text(
        "utf-8"
    ) == f'{header},"No.1, 気づき"\n{second_row}'
    assert (folder / "102.csv").read_text("utf-8") == f"{header}\n"
    assert (folder / "300.csv").read_text("utf-8") == "another store"
