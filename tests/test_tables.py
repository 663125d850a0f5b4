"""Test the core tables' business rules against hand-computed results on small inputs."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brewtally.plans.refresh.period_close import pending_backlog, period_close_check
from brewtally.plans.tables.forms import form_answers_wide, form_question_sections
from brewtally.plans.tables.goals import daily_goal_table
from brewtally.plans.tables.kpis import daily_store_kpis, monthly_store_kpis
from brewtally.plans.tables.orders import order_table
from brewtally.plans.tables.profiles import user_profiles
from brewtally.plans.tables.reservations import reservation_table
from brewtally.plans.tables.sessions import session_table
from brewtally.plans.tables.shift_reports import shift_report_table
from brewtally.plans.tables.views import viewing_table
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources import open_feeds
from brewtally.sources.feeds import FeedsWithOutage
from tests.building import (
    at,
    order,
    page_break,
    question,
    reservation,
    response,
    session,
)
from tests.comparing import assert_rows


def test_orders_are_deduplicated_then_numbered_across_all_stores(
    spark, feeds, destination
):
    orders = [
        order(1, "2025/4/2 9:05", university="北大学 / 本校"),
        order(1, "2025-04-02 09:05:00", origin="live", store="南店"),
        order(2, "2025-04-01", store="OVERSEAS"),
        order(3, None, store="不明店"),
        order(4, "4/3/2025"),
        order(5, "2025-04-03", customer=None),
        order(None, "不明"),
    ]
    published = order_table(spark, feeds(drink_orders=orders), destination)
    assert_rows(
        published,
        "seq visit_count du_id university",
        [
            (1, 1, "2025-04-02_U1_101", "北大学本校"),
            (5, 4, "2025-04-03_U1_101", None),
            (6, None, None, None),
        ],
    )
    warehouse = Warehouse(spark, destination)
    assert_rows(
        warehouse.read("clean_orders").filter("seq = 4"), "du_id", [("NaT_U1_nan",)]
    )
    assert_rows(warehouse.read("unmapped_stores/order_table"), "", [("不明店", 1)])
    assert (
        warehouse.root.names()
        == "clean_orders order_table quarantine unmapped_stores".split()
    )
    rejected = warehouse.read("quarantine/order_table")
    assert_rows(
        rejected,
        "seq ordered_at bad_columns",
        [(7, "不明", ["order_id", "ordered_at"])],
    )


def test_exclusions_apply_to_live_reservations_only(spark, feeds):
    rows = [
        reservation(1, 1),
        reservation(1, 2, origin="live"),
        reservation(2, 2, origin="live"),
    ]
    source = feeds(
        reservations=rows, excluded_sessions=[{"event_id": 1}, {"event_id": None}]
    )
    expected = [("2025-09-01 10:00:00_1_U1",), ("2025-09-01 10:00:00_2_U2",)]
    assert_rows(reservation_table(spark, source), "reservation_id", expected)


def test_club_lookup_normalizes_ids_and_uses_latest_revision(spark, feeds):
    rows = [reservation(1, 1, club_id=club) for club in ("12", "12.0", "テニス")]
    clubs = [
        {"club_id": "12", "club_name": "old", "goal_attendance": "5"},
        {"club_id": "12.0", "club_name": "new", "goal_attendance": "未定"},
    ]
    assert_rows(
        reservation_table(spark, feeds(reservations=rows, clubs=clubs)),
        "club_id club_name goal_attendance",
        [("12", "new", None), ("12", "new", None), ("テニス", None, None)],
    )


def test_sessions_default_to_one_hour_and_are_published_on_request(
    spark, feeds, destination
):
    source = feeds(
        company_sessions=[session(1, end_time=end) for end in (None, "未定", "9:30")]
    )
    end_times = [(at(f"2025-09-01 {time}"),) for time in ("11:00", "11:00", "09:30")]
    assert_rows(session_table(spark, source, destination), "end_at", end_times)
    assert not Warehouse(spark, destination).exists("session_table")
    session_table(spark, source, destination, publish=True)
    assert_rows(
        Warehouse(spark, destination).read("session_table"), "end_at", end_times
    )


def test_shift_reports_handle_year_boundary_and_resubmissions(spark, feeds):
    submitted_at = "2025-12-31T15:30:00.123Z"
    responses = [
        response("same year", submitted_at, "01-01 00:10"),
        response("lands in the future", submitted_at, "12-31 22:00"),
        response("impossible", submitted_at, "02-30 10:00"),
        response("superseded", submitted_at, "2025-12-31 22:00"),
        response(
            "a moment later",
            "2025-12-31T15:30:00.2Z",
            "2025-12-31 22:00",
            invitation="2.9",
        ),
    ]
    assert_rows(
        shift_report_table(spark, feeds(form_responses=responses)),
        "response_id submitted_at shift_in_at staff_number invitation",
        [
            ("same year", at("2026-01-01 00:30"), at("2026-01-01 00:10"), 7, 0),
            ("a moment later", at("2026-01-01 00:30"), at("2025-12-31 22:00"), 7, 2),
        ],
    )


def test_unnumbered_page_break_resets_to_common_section(spark, feeds):
    items = [
        question("a", "1"),
        page_break("１０１ 北店"),
        question(None, "2"),
        page_break("終"),
        question("c", "3"),
    ]
    assert_rows(
        form_question_sections(spark, feeds(form_items=items)),
        "question_id section store",
        [("a", 0, None), ("No ID", 101, "北店"), ("c", 0, None)],
    )


def test_wide_answers_have_unique_column_name_per_answered_question(spark, feeds):
    items = [
        question("a", "No.1"),
        question("b", "no.1"),
        question("c", "unused"),
        page_break("101"),
        question("d", "own"),
    ]
    texts_by_id = {"a": ["x", "y"], "b": [], "d": ["z"], "e`.": ["w"]}
    answers = [
        {"question_id": id_, "text_answers": texts}
        for id_, texts in texts_by_id.items()
    ]
    answered = {
        "response_id": "R1",
        "create_time": "2025-01-01T00:00:00Z",
        "answers": answers,
    }
    unanswered = {"response_id": "R2", "create_time": "?"}
    wide_df = form_answers_wide(
        spark, feeds(form_items=items, form_responses=[answered, answered, unanswered])
    )
    assert wide_df.columns == [
        "response_id",
        "submitted_at",
        "No.1",
        "no.1 (2)",
        "d",
        "e`.",
    ]
    assert_rows(
        wide_df,
        "",
        [("R1", at("2025-01-01 09:00"), "x", "", "z", "w"), ("R2", *[None] * 5)],
    )


def test_goal_store_codes_are_resolved_per_row(spark, feeds):
    store_variants = [
        ("北", None),
        ("\u3000北店\u3000", None),
        ("別館店", None),
        ("北店", 102),
        ("不明店", None),
    ]
    goals = [
        {"tab_no": 1, "store": name, "store_code": code}
        for name, code in store_variants
    ]
    resolved = daily_goal_table(spark, feeds(store_goals=goals))
    assert_rows(
        resolved, "seq store_code", list(enumerate([101, 101, 499, 102, 0], start=1))
    )


def test_extra_video_view_columns_pass_through(spark, tmp_path):
    data = {"seq": [1], "viewing": ["2.9"], "helper_a": ["x"], "備考.1": ["手入力"]}
    pq.write_table(pa.table(data), Path(tmp_path, "video_views.parquet"))
    views = viewing_table(spark, str(tmp_path))
    assert views.columns == [
        "seq",
        "date",
        "viewing",
        "store",
        "store_code",
        "video",
        "備考.1",
    ]
    assert_rows(views, "", [(1, None, 2, None, 0, None, "手入力")])


def test_kpis_count_customer_days_and_fan_out_on_conflicting_goals(spark, feeds):
    visits = [("U1", 1), ("U1", 1), ("U2", 1), (None, 1), ("U1", 2)]
    goals = [("2025/4/2", "1.5"), ("2025/4/2", "2.5"), ("2025/4/3", "3")]
    source = feeds(
        drink_orders=[
            order(i, f"2025-4-{day}", customer)
            for i, (customer, day) in enumerate(visits)
        ],
        store_goals=[
            {"tab_no": 1, "store_code": 101, "target_day": day, "du_goal": du}
            for day, du in goals
        ],
    )
    daily_metrics = [(1, 3, 2, 0.0), (2, 1, 1, 1.5), (2, 1, 1, 2.5), (3, 0, 0, 3.0)]
    expected = [(date(2025, 4, day), *metrics) for day, *metrics in daily_metrics]
    assert_rows(
        daily_store_kpis(spark, source), "date visit_total visit_du du_goal", expected
    )
    assert_rows(monthly_store_kpis(spark, source), "month du", [(date(2025, 4, 1), 3)])


def test_kpis_omit_columns_from_unavailable_feeds(spark, feeds):
    source = open_feeds(spark, feeds(drink_orders=[order(1, "2025-04-01")]))
    partial_source = FeedsWithOutage(
        source, ["video_views", "brochure_actions", "store_goals"]
    )
    assert daily_store_kpis(spark, partial_source).columns[-1] == "reservation_rows"
    assert (
        monthly_store_kpis(spark, partial_source).columns[-1]
        == "planned_attendance_point"
    )


def test_profiles_use_first_order_per_visit_and_prefer_booking_attributes(spark, feeds):
    orders = [
        order(1, "2025-04-01 09:00", grade="1"),
        order(2, "2025-04-01 15:00", grade="2"),
        order(3, "2025-03-31", "U2", grade="3", faculty="法学部"),
        order(4, "2025-04-01", "U3", store="OVERSEAS"),
    ]
    stores = ["南店", "南店", "北店", "北店", None, None, None]
    bookings = [
        reservation(i, 2, store=store, grade=store and "4")
        for i, store in enumerate(stores)
    ]
    assert_rows(
        user_profiles(
            spark,
            feeds(drink_orders=orders, reservations=bookings),
            run_date=date(2026, 2, 10),
        ),
        "connected_id last_ordered_at visit_since_april attendance_since_april grade faculty store",
        [
            ("U1", at("2025-04-01 09:00"), 1, None, "1", None, "北店"),
            ("U2", at("2025-03-31"), 0, 7, "4", "法学部", "北店"),
        ],
    )


def test_period_close_validates_feeds_and_backlog_reads_published_data(
    spark, feeds, destination
):
    source = feeds(
        drink_orders=[order(1, "2026-01-01")],
        video_views=[{"view_date": "2025-12-31 23:59"}],
        reservations=[
            reservation(
                1,
                1,
                "参加予定",
                event_date="2025-12-20",
                pickup="注力している",
                store=None,
            )
        ],
    )
    assert_rows(
        period_close_check(spark, source, destination, "202511", "202512"),
        "feed ok can_close",
        [
            ("order", True, False),
            ("viewing", False, False),
            ("reservation", False, False),
        ],
    )
    backlog = pending_backlog(spark, "no such source", destination, "202511", "202512")
    assert backlog.collect() == [(False, None, 1, 2), (True, None, 1, 2)]
