"""Test each report against hand-computed results on small inputs, including boundary cases."""

from datetime import date, timedelta

import pytest

from brewtally.jobs import all_jobs
from tests.building import at, order, reservation, response, session
from tests.comparing import assert_rows

day = date.fromisoformat
JANUARY = day("2025-01-01")
SEPTEMBER = day("2025-09-01")


@pytest.fixture
def report(spark, feeds):
    return lambda name, **rows: all_jobs()[name](spark, feeds(**rows))


def brochure_request(member_id, acted_at, **overrides):
    defaults = {
        "action_type": "パンフレットがほしい",
        "company": "甲社",
        "store": "北店",
    }
    return {**defaults, "member_id": member_id, "acted_at": acted_at, **overrides}


def test_award_ranking_ties_after_rounding_to_six_decimals(report):
    goals = [(101, "1"), (101, "3"), (102, "3.000001"), (499, "3.0001")]
    ranking = report(
        "store_award_ranking",
        drink_orders=[
            order(i, "2025-11-30", store=store)
            for i, store in enumerate(["北店", "南店", "別館"])
        ],
        store_goals=[
            {"tab_no": 0, "target_month": "2025/9", "store_code": code, "du_goal": goal}
            for code, goal in goals
        ],
    )
    ranks = [(101, 1, 3.0, 1), (102, 1, 3.000001, 1), (499, 1, 3.0001, 3)]
    assert_rows(
        ranking.filter("metric = 'du'"), "store_code actual goal store_rank", ranks
    )
    assert_rows(
        ranking.filter("metric != 'du'"),
        "goal attainment store_rank",
        [(0.0, None, None)] * 9,
    )


def test_pacing_covers_full_month_and_projects_month_end(report):
    goals = [("2025/2/2", "9"), ("2025/2/2", "4"), ("2025/2/28", "6")]
    pacing = report(
        "goal_pacing",
        drink_orders=[
            order(1, "2025-02-01"),
            order(2, "2025-02-01"),
            order(3, "2025-02-02"),
        ],
        store_goals=[
            {"tab_no": 1, "target_day": goal_day, "store": "北", "du_goal": du}
            for goal_day, du in goals
        ],
    )
    expected = [
        (1, 0.0, 1, 0.0, 10.0, None, None),
        (1, 4.0, 2, 4.0, 10.0, 0.5, 5.0),
        *[(0, 0.0, 2, 4.0, 10.0, 0.5, 5.0)] * 25,
        (0, 6.0, 2, 10.0, 10.0, 0.2, 2.0),
    ]
    assert_rows(pacing.drop("date", "store_code"), "", expected)


def test_fiscal_year_starts_in_april_and_missing_prior_year_is_null(report):
    times = ["2022-04-01", "2025-03-31", "2025-04-01", "2025-04-02", "2025-04-02 10:00"]
    rollup = report(
        "fiscal_kpi_rollup", drink_orders=[order(1, time) for time in times]
    )
    expected = [
        *((2022, quarter, 1, 1, 1, None, None) for quarter in (1, None)),
        *((2024, quarter, 1, 1, 1, None, None) for quarter in (4, None)),
        (2025, 1, 3, 2, 1, None, None),
        (2025, None, 3, 2, 1, 1, 2.0),
    ]
    columns = "store_code fiscal_year fiscal_quarter visit_total du customers prior_du du_ratio"
    assert_rows(
        rollup, columns, [(code, *row) for code in (101, None) for row in expected]
    )


def test_club_goal_is_met_when_attendance_equals_goal(report):
    clubs = [
        ("1", "旧", "9"),
        ("1.0", "新", "2"),
        ("2", "零", "0"),
        ("3", "無", "未定"),
    ]
    progress = report(
        "club_goal_progress",
        stores=None,
        clubs=[
            dict(zip(["club_id", "club_name", "goal_attendance"], club))
            for club in clubs
        ],
        reservations=[
            *(reservation(event_id, 1, club_id="1.0") for event_id in (1, 2)),
            reservation(1, 2, "無断欠席", club_id="1"),
            reservation(1, 3, club_id="茶道部"),
        ],
    )
    expected = [
        ("1", "新", 2.0, 2, 0, 1, 1, 1.0, True),
        ("2", "零", 0.0, 0, 0, 0, 0, None, True),
        ("3", "無", None, 0, 0, 0, 0, None, None),
    ]
    assert_rows(progress, "", expected)


def test_reach_deduplicates_students_across_attendance_and_brochure_requests(report):
    ratings = {1: "5", 2: "1", 3: "6"}
    engagement = report(
        "company_engagement",
        stores=None,
        company_sessions=[
            session(1, company="甲社"),
            session(2, company="甲社", canceled_at="2025/8/1"),
        ],
        reservations=[
            *(
                reservation(1, i, company="甲社", satisfaction=score)
                for i, score in ratings.items()
            ),
            reservation(1, 4, "無断欠席", company="甲社", satisfaction="5"),
        ],
        brochure_actions=[
            brochure_request(member, "2025/9/30") for member in (1, 9, 9, None)
        ],
    )
    assert_rows(engagement, "", [(SEPTEMBER, "甲社", 1, 4, 3, 1, 3.0, 4, 4)])


def test_median_fill_rate_with_even_session_count(report):
    sessions = [
        session(i, student_attendance=str(i), student_reserved="8")
        for i in (1, 2, 4, 8)
    ]
    sessions += [
        session(5, canceled_at="2025/8/1"),
        session(
            6, student_attendance_max="0", student_attendance="1", student_reserved="1"
        ),
    ]
    expected = [(SEPTEMBER, 101, None, 6, 1, 32, 33, 16, 1, 0.5, 0.375)]
    assert_rows(report("session_fill_rates", company_sessions=sessions), "", expected)


def test_cube_distinguishes_null_grade_from_subtotal(report):
    bookings = [
        reservation(1, 1, grade="1年"),
        reservation(1, 2, "無断欠席", grade="1年"),
    ]
    bookings += [reservation(1, member, "キャンセル") for member in (3, 4)]
    by_grade = [("1年", 2, 0.0, 0.5), (None, 2, 1.0, None)]
    expected = [
        (mask, *row)
        for mask in range(8)
        for row in ([(None, 4, 0.5, 0.5)] if mask & 2 else by_grade)
    ]
    cube = report("reservation_outcome_cube", reservations=bookings, stores=None)
    assert_rows(cube, "rolled_up grade bookings cancel_rate no_show_rate", expected)


def test_back_to_back_sessions_are_not_double_bookings(report):
    bookings = [
        reservation(3, 1, event_time="10:00:00"),
        reservation(2, 1, "参加予定", event_time="10:59:59"),
        reservation(1, 1, event_time="11:00:00"),
        reservation(4, 1, "キャンセル", event_time="10:00:00"),
        *(reservation(event_id, 2) for event_id in (1, 2)),
    ]
    assert_rows(
        report("double_bookings", reservations=bookings, stores=None),
        "member_id event_id_a event_id_b overlap_seconds both_attended",
        [(1, 2, 3, 1, False), (1, 1, 2, 3599, False), (2, 1, 2, 3600, True)],
    )


def test_session_traffic_is_start_inclusive_and_end_exclusive(report):
    times = [
        "09-01 09:59:59",
        "09-01 10:00",
        "09-01 10:59:59",
        "09-01 11:00",
        "08-25 10:00",
    ]
    traffic = report(
        "session_store_traffic",
        company_sessions=[session(1, meetup_type="Meetup (店舗開催)"), session(2)],
        drink_orders=[
            *(order(1, f"2025-{time}") for time in times),
            order(2, "2025-09-01 10:30", None),
        ],
    )
    assert_rows(
        traffic,
        "event_id order_count customers orders_week_before uplift",
        [(1, 3, 1, 1, 2)],
    )


def test_brochure_conversion_window_is_thirty_days_inclusive(report):
    booked_at = {
        1: "01-31 12:00",
        2: "01-31 12:00:01",
        3: "01-01 12:00",
        4: "01-01 11:59:59",
    }
    conversion = report(
        "brochure_conversion",
        stores=None,
        brochure_actions=[
            *(brochure_request(i, "2025-01-01 12:00") for i in booked_at),
            brochure_request(2, "2025/1/9"),
        ],
        reservations=[
            reservation(
                1,
                i,
                ["参加", "キャンセル"][i > 1],
                company="甲社",
                reservation_day=f"2025-{time}",
            )
            for i, time in booked_at.items()
        ],
    )
    assert_rows(conversion, "", [(JANUARY, "甲社", 4, 2, 1, 0.5, 360.0)])


def test_staff_with_equal_invitations_share_a_rank(report):
    def make_shift_report(day_of_month, staff, **answers):
        return response(
            f"R{day_of_month}",
            "2025-01-20T00:00:00Z",
            f"1-{day_of_month} 9:00",
            staff_number=staff,
            **answers,
        )

    shifts = [
        make_shift_report(1, "1", staff_name="甲 一", invitation="1"),
        make_shift_report(2, "1", invitation="3"),
        make_shift_report(3, "2", invitation="4", non_announcement="12"),
        make_shift_report(4, "3", target_count="0"),
    ]
    assert_rows(
        report("staff_scorecard", form_responses=shifts),
        "staff_number staff_name shifts announcement_rate invitation_rate store_rank",
        [
            (1, "甲一", 2, 0.75, 0.25, 1),
            (2, None, 1, -0.5, 0.5, 1),
            (3, None, 1, None, None, 3),
        ],
    )


def test_hourly_average_divides_by_open_days_per_weekday(report):
    times = ["01-06 9:00", "01-06 9:30", "01-06 9:59:59", "01-13 10:00", "01-12 0:00"]
    traffic = report(
        "hourly_traffic", drink_orders=[order(1, f"2025-{time}") for time in times]
    )
    expected = [
        (1, 9, 3, 1, 2, 1.5, 3),
        (1, 10, 1, 1, 2, 0.5, 1),
        (7, 0, 1, 1, 1, 1.0, 1),
    ]
    assert_rows(traffic.drop("store_code"), "", expected)


def test_top_drinks_breaks_ties_by_code_point_and_computes_share_over_all_drinks(
    report,
):
    drinks = ["茶", "茶", "茶", "b", "B", "a", "ｚ", "𠮷", None]
    orders = [order(i, "2025-01-01", drink=drink) for i, drink in enumerate(drinks)]
    expected = [
        (1, "茶", 0.375),
        *((rank, drink, 0.125) for rank, drink in enumerate("Babｚ", 2)),
    ]
    assert_rows(
        report("top_drinks", drink_orders=orders),
        "drink_rank drink order_share",
        expected,
    )


def test_active_customer_windows_span_exactly_seven_and_twenty_eight_days(report):
    orders = [
        order(1, "2025-01-01"),
        order(2, "2025-01-30"),
        order(3, "2025-01-30", "U2"),
    ]
    metrics = [(1, 1, 1, 1, 1.0), *[(0, 1, 1, 0, 0.0)] * 6, *[(0, 0, 1, 0, 0.0)] * 21]
    metrics += [(0, 0, 0, 0, None), (2, 2, 2, 1, 1.0)]
    expected = [
        (JANUARY + timedelta(offset), 101, *row) for offset, row in enumerate(metrics)
    ]
    assert_rows(report("rolling_active_customers", drink_orders=orders), "", expected)


def test_anomaly_requires_fifty_six_days_of_history_and_deviation_above_threshold(
    report,
):
    visitors_by_day = {0: 1, 7: 1, 14: 1, 21: 1, 55: 9, 56: 6, 57: 5}
    orders = [
        order(1, str(JANUARY + timedelta(offset)), f"U{customer}")
        for offset, count in visitors_by_day.items()
        for customer in range(count)
    ]
    expected = [(JANUARY + timedelta(56), 101, 6, 0.5, 0.5, "high")]
    assert_rows(report("visit_anomalies", drink_orders=orders), "", expected)


def test_store_overlap_counts_distinct_customers(report):
    visits = [
        ("U1", "北店"),
        ("U1", "北店"),
        ("U1", "OVERSEAS"),
        ("U2", "北店"),
        ("U3", "南店"),
    ]
    orders = [
        order(i, None, customer, store=store)
        for i, (customer, store) in enumerate(visits)
    ]
    assert_rows(
        report("store_customer_overlap", drink_orders=orders),
        "",
        [(101, 901, 2, 1, 1, 0.5)],
    )


def test_cohort_retention_includes_months_with_no_active_customers(report):
    orders = [
        order(1, "2025-03-01", store="南店"),
        order(2, "2025-01-31"),
        order(3, "2025-01-01", "U2"),
    ]
    expected = [
        (JANUARY, 101, i, 2, active, active / 2) for i, active in enumerate([2, 0, 1])
    ]
    assert_rows(report("cohort_retention", drink_orders=orders), "", expected)


def test_funnel_counts_only_sessions_strictly_after_first_order(report):
    funnel = report(
        "visit_to_attendance_funnel",
        drink_orders=[order(1, "2025-09-01 10:00", f"U{i}") for i in range(1, 5)],
        reservations=[
            reservation(1, 1),
            reservation(2, 2, "キャンセル", event_date="2025/9/2"),
            reservation(2, 3, event_date="2025/9/2"),
            *(reservation(i, 4, event_date=f"2025/9/{i}") for i in (5, 9)),
        ],
    )
    assert_rows(funnel, "", [(SEPTEMBER, 101, 4, 3, 2, 1, 2.5)])


def test_visit_attribution_window_is_seven_days_inclusive(report):
    booked_at = ["01-01 11:59:59", "01-01 12:00", "01-08 12:00", "01-08 12:00:01"]
    attribution = report(
        "booking_visit_attribution",
        drink_orders=[
            order(1, "2025-01-01 12:00"),
            order(2, "2025-01-01 12:00", store="南店"),
        ],
        reservations=[
            reservation(i, 1, reservation_day=f"2025-{time}")
            for i, time in enumerate(booked_at)
        ],
    )
    expected = [(0, None, None), (1, 102, 0), (2, 102, 604_800), (3, None, None)]
    assert_rows(attribution, "event_id visit_store_code seconds_since_visit", expected)


def test_lapsed_regular_requires_five_visit_days_and_sixty_inactive_days(report):
    def make_visits(customer, last_date, count):
        return [
            order(1, str(day(last_date) - timedelta(2 * i)), customer)
            for i in range(count)
        ]

    lapsed = report(
        "lapsed_regulars",
        drink_orders=[
            *(
                row
                for customer in ("U1", "U2")
                for row in make_visits(customer, "2025-10-11", 5)
            ),
            *make_visits("U3", "2025-10-12", 5),
            *make_visits("U4", "2025-10-11", 4),
            order(1, "2025-12-11"),
        ],
        reservations=[
            reservation(1, i, "参加予定", event_date=f"2025/12/{8 + i}") for i in (1, 2)
        ],
    )
    assert_rows(lapsed, "", [("U1", 101, 5, day("2025-10-11"), 60, 2.0)])


def test_university_reach_counts_visitors_and_attendees(report):
    reach = report(
        "university_reach",
        drink_orders=[
            order(1, "2025-03-31", customer, university="甲大学")
            for customer in ("U1", "U2")
        ],
        reservations=[
            *(reservation(1, i, university="甲大学") for i in (2, 3)),
            reservation(1, 4),
        ],
    )
    expected = [
        ("甲大学", None, 3, 2, 2, 1, 2, 2, 2, 2 / 3),
        (None, None, 1, 0, 1, 0, 1, 0, 1, 1.0),
    ]
    assert_rows(reach, "", expected)


def test_reverted_attribute_value_starts_new_version(report):
    grades = {4: "1年", 1: "1年", 2: None, 3: "2年", 5: "1年"}
    orders = [order(i, f"2025-01-0{i}", grade=grade) for i, grade in grades.items()]
    expected = [
        (1, "1年", at("2025-01-01"), at("2025-01-03"), 1, False),
        (2, "2年", at("2025-01-03"), at("2025-01-04"), 1, False),
        (3, "1年", at("2025-01-04"), None, 2, True),
    ]
    history = report("customer_attribute_history", drink_orders=orders, stores=None)
    assert_rows(history, "", [("U1", "grade", *row) for row in expected])


def test_guest_card_does_not_link_identity_clusters(report):
    links = [
        ("b", 1),
        ("B", 1),
        ("B", 2),
        ("U0000000000", 2),
        ("U0000000000", 3),
        ("2", 3),
    ]
    rows = [reservation(None, member, connected_id=key) for key, member in links]
    clusters = report("customer_identity_clusters", reservations=rows, stores=None)
    assert_rows(clusters, "", [("b", "B", 2, 2), ("B", "B", 2, 2), ("2", "2", 1, 1)])
