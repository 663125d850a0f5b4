"""Test each audit on a small dataset against manually calculated results."""

from datetime import date

from brewtally.plans.audits import arrivals, cleaning, reconciliation
from brewtally.plans.refresh.period_close import store_close_readiness
from tests.building import order, reservation, response, session
from tests.comparing import assert_rows

day = date.fromisoformat


def test_order_gaps_require_three_days_and_include_ongoing_gaps(spark, feeds):
    north_orders = [order(1, f"2025-01-{day_no:02}") for day_no in (1, 4, 8, 10)]
    other_orders = [
        order(2, "2025-01-07", None, store="南店"),
        order(3, "2025-01-20", store="不明"),
    ]
    gaps_df = arrivals.store_order_gaps(
        spark, feeds(drink_orders=north_orders + other_orders)
    )
    expected = [
        (101, day("2025-01-05"), day("2025-01-07"), 3, False),
        (102, day("2025-01-08"), day("2025-01-10"), 3, True),
    ]
    assert_rows(gaps_df, "", expected)


def test_late_order_audit_measures_calendar_months_per_store(spark, feeds):
    times = ["2024-12-31", "2025-02-01", "2024-12-30", "2025-01-31", "2024-12-31"]
    orders = [*(order(1, time) for time in times), order(2, "2024-12-01", store="南店")]
    expected = [
        (day("2024-12-01"), 101, 2, 1, 2, 0.5),
        (day("2025-01-01"), 101, 1, 1, 1, 1.0),
        (day("2025-02-01"), 101, 1, 0, 0, 0.0),
        (day("2024-12-01"), 102, 1, 0, 0, 0.0),
    ]
    assert_rows(
        arrivals.late_order_audit(spark, feeds(drink_orders=orders)), "", expected
    )


def test_unmapped_store_names_are_reported_separately_with_suggested_codes(
    spark, feeds
):
    names = ["北店", "　北店", "北", "北", "別館店", "月面", None]
    source = feeds(
        drink_orders=[order(i, None, store=name) for i, name in enumerate(names)]
    )
    expected = [
        ("　北店", 1, 101),
        ("北", 2, 101),
        ("別館店", 1, 499),
        ("月面", 1, None),
    ]
    assert_rows(
        cleaning.unmapped_store_audit(spark, source),
        "",
        [("order", name, row_count, 6, code) for name, row_count, code in expected],
    )


INVALID_FEEDS = {
    "drink_orders": [
        order(None, "2025-02-30"),
        order(1, "2025/1/1"),
        order(1, "2025-01-01"),
        order(2, None, store="屋台店"),
    ],
    "reservations": [
        reservation(9, None, origin="live"),
        reservation(9, None),
        reservation(9, 1),
    ],
    "excluded_sessions": [{"event_id": 9}],
    "company_sessions": [
        session(None, origin="live"),
        session(None),
        session(1, start_time=None),
    ],
    "form_responses": [
        response("R1", "2025-01-01T00:00:00Z", "1-1 8:00", target_count="多")
    ]
    * 2,
}


def test_rejected_rows_exclude_dropped_rows(spark, feeds):
    expected = [
        ("order_table", "1", ["order_id", "ordered_at"]),
        ("reservation_table", "2", ["member_id"]),
        ("session_table", "2", ["event_id"]),
        ("shift_report_table", "R1", ["target_count"]),
    ]
    assert_rows(
        cleaning.rejected_rows(spark, feeds(**INVALID_FEEDS, stores=None)), "", expected
    )


def test_row_accounting_assigns_each_source_row_to_one_category(spark, feeds):
    empty_tables = (
        "viewing_table",
        "brochure_table",
        "daily_goal_table",
        "monthly_goal_table",
    )
    expected = [
        ("order_table", 4, 0, 1, 1, 1, 1),
        ("reservation_table", 3, 1, 1, 0, 0, 1),
        ("session_table", 3, 2, 1, 0, 0, 0),
        *((name, 0, 0, 0, 0, 0, 0) for name in empty_tables),
    ]
    assert_rows(
        cleaning.feed_row_accounting(spark, feeds(**INVALID_FEEDS)), "", expected
    )


def test_shift_responses_are_classified_by_outcome(spark, feeds):
    nine_am_local = "2025-03-01T00:00:00Z"
    responses = [
        response("A", nine_am_local, "3-1 9:00", staff_number=None),
        response("B", nine_am_local, "2-30 9:00"),
        *[response("C", nine_am_local, "3-1 9:00")] * 2,
        response("D", nine_am_local, "2025-3-1 9:00"),
        response("E", nine_am_local, "2025-3-1 9:01"),
    ]
    expected = [
        ("A", "rejected", None, 1, False),
        ("B", "bad_shift", None, 1, False),
        ("C", "superseded", "D", 2, True),
        ("D", "kept", None, 1, False),
        ("E", "future_shift", None, 1, False),
    ]
    source = feeds(form_responses=responses, stores=None)
    assert_rows(cleaning.shift_response_outcomes(spark, source), "", expected)


def test_order_reconciliation_compares_values_ignoring_date_format(spark, feeds):
    orders = [
        *(order(order_id, "2025-01-01") for order_id in (1, 2, 3, 3)),
        *(order(order_id, "1/1/2025", origin="live") for order_id in (2, 4)),
        order(3, "2025-01-01", origin="live", drink="茶"),
        order(5, None),
    ]
    result_df = reconciliation.order_source_reconciliation(
        spark, feeds(drink_orders=orders, stores=None)
    )
    assert_rows(
        result_df,
        "",
        [(day("2025-01-01"), 1, 1, 1, 1, 1, False), (None, 1, 0, 0, 0, 0, True)],
    )


def test_session_headcounts_are_reconciled_with_current_bookings(spark, feeds):
    source = feeds(
        stores=None,
        company_sessions=[
            session(1, student_attendance="9"),
            session(1, student_attendance="1"),
            session(2, student_reserved="3", student_attendance="0"),
            session(3),
        ],
        reservations=[
            reservation(1, 1, "参加予定"),
            reservation(1, 1),
            reservation(2, 1, "無断欠席"),
            reservation(2, 2, "キャンセル"),
            reservation(4, 1),
        ],
    )
    expected = [
        (1, None, 1, 1, 1, None, 0, "match"),
        (2, 3, 0, 1, 0, 2, 0, "mismatch"),
        (3, None, 4, 0, 0, None, 4, "no_bookings"),
        (4, None, None, 1, 1, None, None, "no_session"),
    ]
    assert_rows(
        reconciliation.session_headcount_reconciliation(spark, source), "", expected
    )


def test_archived_rows_of_an_excluded_session_still_earn_points(spark, feeds):
    source = feeds(
        stores=None,
        excluded_sessions=[{"event_id": event_id} for event_id in (1, 1, 2, None)],
        reservations=[
            *[reservation(1, None, origin="live")] * 2,
            *[reservation(1, 1, pickup="注力している")] * 2,
            reservation(1, 2, "参加予定"),
        ],
    )
    expected = [(1, 2, 2, 2, 2, 1), (2, 1, 0, 0, 0, 0)]
    assert_rows(reconciliation.excluded_session_leakage(spark, source), "", expected)


def test_goal_audit_reports_conflicts_and_uses_latest_revision(spark, feeds):
    daily = [("2024/2/1", "1"), ("2024/2/1", "2.5"), ("2024/2/29", None)]
    goals = [
        {"tab_no": 1, "target_day": d, "store_code": 101, "du_goal": du}
        for d, du in daily
    ]
    monthly = [("2024/2", "99"), ("2024/2", "10"), ("2024/3", "0")]
    goals += [
        {"tab_no": 0, "target_month": m, "store_code": 101, "du_goal": du}
        for m, du in monthly
    ]
    expected = [
        (day("2024-02-01"), 101, 2, 27, 1, 2, 2.5, 10.0, 0.25),
        (day("2024-03-01"), 101, 0, 31, 0, 1, 0.0, 0.0, None),
    ]
    assert_rows(
        reconciliation.goal_consistency_audit(spark, feeds(store_goals=goals)),
        "",
        expected,
    )


def test_shift_reports_are_reconciled_with_orders_and_bookings(spark, feeds):
    source = feeds(
        form_responses=[
            response("R1", "2025-01-01T09:00:00Z", "1-1 9:00", invitation="3")
        ],
        drink_orders=[
            *(order(i, "2025-01-01", None) for i in range(4)),
            order(9, "2025-01-02"),
        ],
        reservations=[
            reservation(1, 1, "キャンセル", reservation_day="2025/1/3 23:59")
        ],
    )
    expected = [
        (day("2025-01-01"), 101, 1, 10, 3, 4, 0, 2.5, False),
        (day("2025-01-02"), 101, 0, 0, 0, 1, 0, 0.0, True),
        (day("2025-01-03"), 101, 0, 0, 0, 0, 1, None, False),
    ]
    assert_rows(
        reconciliation.shift_activity_reconciliation(spark, source), "", expected
    )


def test_store_close_readiness_at_period_boundary(spark, feeds):
    source = feeds(
        drink_orders=[
            order(1, "2025-12-01"),
            order(2, "2025-11-30 23:59:59", store="南店"),
        ],
        video_views=[
            {"view_date": "2025/12/1", "store_code": code} for code in (101, 102)
        ],
        reservations=[
            reservation(
                1, 1, "参加予定", event_date="2025/12/1", event_time="00:00:00"
            ),
            reservation(2, 1, "参加予定", store="別館"),
        ],
    )
    assert_rows(
        store_close_readiness(spark, source),
        "store_code orders_ok views_ok pending_count can_close",
        [
            (101, True, True, 0, True),
            (102, False, True, 0, False),
            (499, False, False, 1, False),
        ],
    )
