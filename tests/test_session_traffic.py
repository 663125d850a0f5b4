"""Test store traffic counts for randomly generated, overlapping sessions."""

import random
import re
from datetime import timedelta

from brewtally.plans.reports.sessions import compute_session_traffic
from tests.building import at, make_dataframe
from tests.comparing import assert_rows


def test_counts_overlapping_session_traffic_without_grouping_by_customer(spark, capsys):
    rng, week = random.Random(3), timedelta(days=7)

    def random_duration(max_minutes):
        return timedelta(
            minutes=rng.randrange(5, max_minutes, 5), seconds=rng.choice([-1, 0, 0, 1])
        )

    def random_store_and_time():
        base_time = at("2025-09-01 21:00") - rng.randrange(2) * week
        return rng.choice([101, 102]), base_time + random_duration(360)

    sessions = [
        (i, *(slot := random_store_and_time()), slot[1] + random_duration(120))
        for i in range(40)
    ]
    customers = [None, *["shared"] * 8, *(f"U{i}" for i in range(40))]
    orders = [(*random_store_and_time(), rng.choice(customers)) for _ in range(600)]

    def get_order_customers(store, start, end):
        return [
            customer
            for code, time, customer in orders
            if code == store and start <= time < end
        ]

    expected = []
    for event_id, store, start, end in sessions:
        current = get_order_customers(store, start, end)
        prior = get_order_customers(store, start - week, end - week)
        expected.append(
            (event_id, len(current), len(set(current) - {None}), len(prior))
        )
    time_fields = "start_at timestamp_ntz, end_at timestamp_ntz"
    traffic = compute_session_traffic(
        make_dataframe(
            spark, f"event_id long, store_code long, {time_fields}", sessions
        ),
        make_dataframe(
            spark,
            "store_code long, ordered_at timestamp_ntz, connected_id string",
            orders,
        ),
    )
    assert_rows(traffic, "event_id order_count customers orders_week_before", expected)
    traffic.explain()
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", capsys.readouterr().out)
    assert grouping_keys and not any("connected_id" in keys for keys in grouping_keys)
